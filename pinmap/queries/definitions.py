"""Shared DuckDB SQL fragments for the reference queries. Kept simple; intended for small data."""


def parse_strict_time(expr: str, pattern: str, time_format: str) -> str:
    """Return SQL that parses a timestamp matching both a regex and `strptime` format, else null."""
    parsed = f"try_strptime(upper({expr}), '{time_format}')"
    return f"IF(regexp_full_match({expr}, '{pattern}'), {parsed}, NULL)"


def incident_time(expr: str) -> str:
    """Return SQL that strictly parses `MM/dd/yyyy hh:mm:ss AM`."""
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:[0-5]\d [AaPp][Mm]"
    return parse_strict_time(expr, pattern, "%m/%d/%Y %I:%M:%S %p")


def parse_request_time(expr: str) -> str:
    """Return SQL that strictly parses `MM/dd/yyyy`."""
    return parse_strict_time(expr, r"\d\d/\d\d/\d{4}", "%m/%d/%Y")


def post_time(expr: str) -> str:
    """Return SQL that strictly parses `yyyy-MM-dd HH:mm:ss`."""
    return parse_strict_time(
        expr, r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d", "%Y-%m-%d %H:%M:%S"
    )


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal with optional exponent and padding (null if invalid)."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"IF(regexp_full_match({expr}, '{pattern}'), TRY_CAST(trim({expr}) AS DOUBLE), NULL)"


def integer(expr: str) -> str:
    """Return SQL that parses a 64-bit integer (null if invalid)."""
    return (
        rf"IF(regexp_full_match({expr}, '[+-]?\d+'), TRY_CAST({expr} AS BIGINT), NULL)"
    )


HAS_GEOMETRY = """coalesce(
    len(rings) > 0 AND list_count(rings) = len(rings)
    AND len([v FOR v IN flatten(rings) IF isfinite(v.x) AND isfinite(v.y)]) = len(flatten(rings)),
    false)"""


def edges(layer: str, key: str) -> str:
    """Return a subquery of a layer's edges, with endpoints `a` and `b` and the ring number."""
    return f"""(
        SELECT {key}, ring_no, ring[i] AS a, ring[i % len(ring) + 1] AS b
        FROM (
            SELECT {key}, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
            FROM {layer} WHERE {HAS_GEOMETRY}
        ), unnest(range(1, len(ring) + 1)) AS places(i))"""


def orientation(a: str, b: str, p: str) -> str:
    """Return SQL for the cross product, positive if `p` is left of the line from `a` to `b`."""
    return f"(({b}.x - {a}.x) * ({p}.y - {a}.y) - ({b}.y - {a}.y) * ({p}.x - {a}.x))"


def on_edge(a: str, b: str, p: str) -> str:
    """Return a predicate for whether `p` lies on the edge from `a` to `b`."""
    return f"""({orientation(a, b, p)} = 0
        AND {p}.x BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x)
        AND {p}.y BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))"""


def ray_crosses(a: str, b: str, p: str) -> str:
    """Return a predicate for whether an eastward ray from `p` crosses the edge from `a` to `b`."""
    return f"(({a}.y > {p}.y) != ({b}.y > {p}.y) AND ({orientation(a, b, p)} > 0) = ({b}.y > {a}.y))"


def point_in_polygon(points: str, layer: str, key: str) -> str:
    """Return a subquery of `x`, `y` and `key` for each distinct point and covering polygon."""
    return f"""(
        SELECT p.x, p.y, {key}
        FROM (SELECT DISTINCT x, y FROM {points} WHERE isfinite(x) AND isfinite(y)) p
        JOIN (
            SELECT *, min(a.x) OVER whole AS west, max(a.x) OVER whole AS east,
                unnest(generate_series(
                    floor(least(a.y, b.y) * 256)::BIGINT, floor(greatest(a.y, b.y) * 256)::BIGINT
                )) AS band
            FROM {edges(layer, key)} WINDOW whole AS (PARTITION BY {key})
        ) ON band = floor(p.y * 256) AND p.x BETWEEN west AND east
        GROUP BY ALL
        HAVING bool_or({on_edge("a", "b", "p")})
            OR count_if({ray_crosses("a", "b", "p")}) % 2 = 1)"""


def components(nodes: str, links: str) -> str:
    """Return a connected components subquery over the symmetric edge table `links(a, b)`.

    Each `node` is labelled with the smallest reachable node as its `component`.
    """
    return f"""(
        WITH RECURSIVE reached(origin, node) AS (
            SELECT node, node FROM {nodes} WHERE node NOT IN (SELECT a FROM {links} WHERE b < a)
            UNION SELECT origin, b FROM reached JOIN {links} ON a = node WHERE b > origin)
        SELECT node, min(origin) AS component FROM reached GROUP BY node)"""


def near(a: str, b: str, radius: float) -> str:
    """Return a predicate for whether two points are at most `radius` apart."""
    squared_distance = (
        f"({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y)"
    )
    radius_sql = f"{radius}::DOUBLE"
    prefilter = f"{b}.x BETWEEN {a}.x - 2 * {radius_sql} AND {a}.x + 2 * {radius_sql}"
    return f"{prefilter} AND {squared_distance} <= {radius_sql} * {radius_sql}"


VALID_LON_LAT = "isfinite(x) AND isfinite(y) AND abs(x) <= 180 AND abs(y) <= 90"
HAS_COORDINATES = "isfinite(x) AND isfinite(y)"
HAS_LABEL = "arrest IN ('true', 'false')"

INCIDENTS_WITH_TIME = f"(SELECT *, {incident_time('date_text')} AS t FROM incidents)"
ZIP_MATCHES = point_in_polygon("incidents", "zip_areas", "zip_code")
PREPARED_INCIDENTS = (
    f"(SELECT * FROM {INCIDENTS_WITH_TIME} JOIN {ZIP_MATCHES} USING (x, y))"
)

POSTS = f"""(
    SELECT post_id, {parse_decimal("longitude")} AS x, {parse_decimal("latitude")} AS y,
        {post_time("time_text")} AS t,
        list_sort(list_distinct([k FOR k IN string_split(lower(post_text), ',') IF k != '']))
            AS words
    FROM posts)"""
COUNTY_POSTS = f"(SELECT * FROM {POSTS} JOIN {point_in_polygon(POSTS, 'counties', 'geoid')} USING (x, y))"

REQUESTS = f"""(
    SELECT *, {parse_request_time("start_date")} AS t0, {parse_request_time("end_date")} AS t1,
        coalesce(t0 IS NOT NULL AND t1 IS NOT NULL AND isfinite(x_min) AND isfinite(x_max)
            AND isfinite(y_min) AND isfinite(y_max), false) AS is_valid
    FROM report_requests)"""
IN_REQUEST = """is_valid AND t BETWEEN t0 AND t1
    AND x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max"""

SPLIT_LINES = """(
    SELECT *, [
        IF(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM incident_lines)"""
DATA_LINES = f"""(
    SELECT line.*, [replace(name, ' ', '') FOR name IN header.fields] AS headings
    FROM {SPLIT_LINES} line JOIN {SPLIT_LINES} header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1)"""


def field(name: str) -> str:
    """Return SQL that selects a `DATA_LINES` field by its normalized header name."""
    return f"nullif(fields[list_position(headings, '{name}')], '')"
