"""Planar geometry as Spark SQL expressions, for `selectExpr`, `where`, `expr` or `spark.sql`.

Each function takes SQL expression strings (usually column names) and returns a SQL string that
uses only built-in functions. These formulas have hundreds of terms; building them as strings
keeps the arithmetic readable and sends each one to Spark in a single call.

A polygon is an array of rings and a ring is an array of `struct<x, y>` vertices; an unclosed ring
is treated as closed. A polygon covers the points on its edges and those inside an odd number of
its rings (the even-odd rule), so ring order and orientation do not matter. An edge is a
`struct<x1, y1, x2, y2>` with its lower endpoint first.
"""

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
RING_MIN_VERTICES = 4


def point(x: str, y: str) -> str:
    """Build a vertex struct from two coordinates."""
    return f"named_struct('x', double({x}), 'y', double({y}))"


def has_geometry(rings: str = "rings") -> str:
    """Return false for null or empty `rings`, a null ring, or a null or non-finite vertex."""
    return f"""coalesce(
        array_size({rings}) > 0 AND forall(
            flatten({rings}), v -> abs(v.x) < double('inf') AND abs(v.y) < double('inf')),
        false)"""


def ring_vertex_pairs(ring: str) -> str:
    """Pair each vertex `a` with the next vertex `b`, wrapping from the last to the first."""
    next_vertices = f"concat(slice({ring}, 2, array_size({ring})), slice({ring}, 1, 1))"
    vertex_type = "struct<x: double, y: double>"
    return f"CAST(arrays_zip({ring}, {next_vertices}) AS array<struct<a: {vertex_type}, b: {vertex_type}>>)"


def edge(a: str, b: str) -> str:
    """Build an edge with endpoints in canonical order, so rounding is independent of direction."""
    return f"""IF({a}.y < {b}.y OR ({a}.y = {b}.y AND {a}.x <= {b}.x),
        named_struct('x1', {a}.x, 'y1', {a}.y, 'x2', {b}.x, 'y2', {b}.y),
        named_struct('x1', {b}.x, 'y1', {b}.y, 'x2', {a}.x, 'y2', {a}.y))"""


def ring_edges(ring: str) -> str:
    """Return all edges of a ring, including the closing edge."""
    return f"transform({ring_vertex_pairs(ring)}, step -> {edge('step.a', 'step.b')})"


def west(segment: str) -> str:
    """Return the minimum x of an edge."""
    return f"least({segment}.x1, {segment}.x2)"


def east(segment: str) -> str:
    """Return the maximum x of an edge."""
    return f"greatest({segment}.x1, {segment}.x2)"


def side_of_edge(segment: str, x: str, y: str) -> str:
    """Return the cross product: positive left of the edge, negative right of it, 0 if collinear."""
    x1, y1, x2, y2 = _endpoint_coords(segment)
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def ray_crossings(edges: str, x: str, y: str) -> str:
    """Count the edges crossed by a ray cast east from the point; null if it starts on an edge."""
    return f"""aggregate({edges}, 0, (crossed, e) -> CASE
        WHEN {y} < e.y1 OR {y} > e.y2 OR ({x} > e.x1 AND {x} > e.x2) THEN crossed
        WHEN ({x} < e.x1 AND {x} < e.x2) OR {side_of_edge("e", x, y)} > 0
            THEN IF({y} < e.y2, crossed + 1, crossed)
        WHEN {side_of_edge("e", x, y)} < 0 THEN crossed
    END)"""


def edges_cross(a: str, b: str) -> str:
    """Check whether two edges intersect at a single point that is interior to both."""
    return f"""({a}.y1 < {b}.y2 AND {b}.y1 < {a}.y2
        AND {_straddle_sign(a, b)} < 0 AND {_straddle_sign(b, a)} < 0)"""


def edges_touch(a: str, b: str) -> str:
    """Check whether two edges have any point in common."""
    return f"""({a}.y1 <= {b}.y2 AND {b}.y1 <= {a}.y2
        AND {west(a)} <= {east(b)} AND {west(b)} <= {east(a)}
        AND {_straddle_sign(a, b)} <= 0 AND {_straddle_sign(b, a)} <= 0)"""


def crossing_y(a: str, b: str) -> str:
    """Return the y coordinate of the intersection of two crossing edges."""
    x1, y1, x2, y2 = _endpoint_coords(a)
    start_side = side_of_edge(b, x1, y1)
    end_side = side_of_edge(b, x2, y2)
    return (
        f"({y1} + ({y2} - {y1}) * try_divide({start_side}, {start_side} - {end_side}))"
    )


def edge_x_at_y(segment: str, y: str) -> str:
    """Interpolate the x coordinate of a non-horizontal edge at `y`."""
    x1, y1, x2, y2 = _endpoint_coords(segment)
    return f"({x1} + ({x2} - {x1}) * try_divide({y} - {y1}, {y2} - {y1}))"


def distance_to_edge(segment: str, x: str, y: str) -> str:
    """Return the shortest distance from a point to an edge."""
    x1, y1, x2, y2 = _endpoint_coords(segment)
    dx = f"({x2} - {x1})"
    dy = f"({y2} - {y1})"
    px = f"({x} - {x1})"
    py = f"({y} - {y1})"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped = f"least(greatest({projection}, 0), 1)"
    return (
        f"sqrt(power({px} - {clamped} * {dx}, 2) + power({py} - {clamped} * {dy}, 2))"
    )


def signed_area(ring: str) -> str:
    """Return a ring's signed area (shoelace formula), which is negative if it is clockwise.

    It is computed relative to the first vertex to preserve precision for very small rings.
    """
    dy = f"{_next_vertex(ring)}.y - coalesce(get({ring}, i - 1), v).y"
    terms = f"transform({ring}, (v, i) -> (v.x - {ring}[0].x) * ({dy}))"
    return f"({_array_sum(terms)} / 2)"


def oriented_area(rings: str = "rings") -> str:
    """Return the area of a polygon with clockwise outer rings and counter-clockwise holes."""
    return f"aggregate({rings}, 0D, (area, r) -> area - {signed_area('r')})"


def perimeter(rings: str = "rings") -> str:
    """Return the total length of all edges, including those of holes."""
    length = f"hypot({_next_vertex('r')}.x - v.x, {_next_vertex('r')}.y - v.y)"
    return _array_sum(
        f"flatten(transform({rings}, r -> transform(r, (v, i) -> {length})))"
    )


def ring_count(rings: str = "rings") -> str:
    """Count the rings; 0 if `rings` is null."""
    return f"coalesce(array_size({rings}), 0)"


def clockwise_ring_count(rings: str = "rings") -> str:
    """Count the rings with a negative signed area, i.e. the parts of a valid polygon."""
    return ring_count(f"filter({rings}, r -> {signed_area('r')} < 0)")


def vertex_count(rings: str = "rings") -> str:
    """Count the stored vertices, including closing vertices; 0 if `rings` is null."""
    return f"coalesce(array_size(flatten({rings})), 0)"


def bounds(vertices: str = "flatten(rings)") -> tuple[str, ...]:
    """Return x_min, y_min, x_max and y_max for an array of vertices."""
    return tuple(
        f"array_{agg_name}({vertices}.{axis})"
        for agg_name in ("min", "max")
        for axis in "xy"
    )


def has_wrong_orientation(ring: str, rings: str) -> str:
    """Check whether a ring is a clockwise hole or a counter-clockwise outer ring.

    A hole is a ring inside an odd number of the polygon's other `rings`.
    """
    enclosing_rings = f"filter({rings}, other -> {_is_ring_inside(ring, 'other')})"
    is_hole = f"array_size({rings}) > 1 AND array_size({enclosing_rings}) % 2 = 1"
    return f"({signed_area(ring)} * IF({is_hole}, -1, 1) > 0)"


def enclosing_ring_indices(rings: str = "rings") -> str:
    """For each ring, return the zero-based indices of the other rings that enclose it."""
    indices = f"transform({rings}, (unused, n) -> n)"
    return f"transform({rings}, r -> filter({indices}, n -> {_is_ring_inside('r', f'{rings}[n]')}))"


def shell_indices(enclosing_indices: str) -> str:
    """Return each ring's shell index, given the output of `enclosing_ring_indices`.

    An outer ring maps to itself, and a hole maps to its innermost enclosing outer ring.
    """
    outer_indices = f"filter(others, n -> size({enclosing_indices}[n]) % 2 = 0)"
    innermost = f"array_max(transform({outer_indices}, n -> array(size({enclosing_indices}[n]), n)))[1]"
    shell = f"coalesce(IF(size(others) % 2 = 1, {innermost}, NULL), own)"
    return f"transform({enclosing_indices}, (others, own) -> {shell})"


def is_unclosed(ring: str) -> str:
    """Check whether a ring's last vertex differs from its first; null for an empty ring."""
    return f"(try_element_at({ring}, 1) != try_element_at({ring}, -1))"


def close_rings(rings: str = "rings") -> str:
    """Close every ring, then drop those with fewer than four vertices; null if none remain."""
    closed_rings = (
        f"transform({rings}, r -> IF({is_unclosed('r')}, array_append(r, r[0]), r))"
    )
    valid_rings = f"filter({closed_rings}, r -> array_size(r) >= {RING_MIN_VERTICES})"
    return f"IF({has_geometry(rings)} AND array_size({valid_rings}) > 0, {valid_rings}, NULL)"


def orient_rings(rings: str = "rings") -> str:
    """Orient outer rings clockwise and holes counter-clockwise."""
    return f"transform({rings}, r -> IF({has_wrong_orientation('r', rings)}, reverse(r), r))"


def _next_vertex(ring: str) -> str:
    """Return the vertex after index `i`, wrapping around to the first."""
    return f"coalesce(get({ring}, i + 1), {ring}[0])"


def _array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, number) -> total + number)"


def _endpoint_coords(segment: str) -> list[str]:
    return [f"{segment}.{field}" for field in ("x1", "y1", "x2", "y2")]


def _straddle_sign(segment: str, other: str) -> str:
    """Return -1 if the endpoints of `other` straddle the edge's line, 0 if one is on it, else 1."""
    x1, y1, x2, y2 = _endpoint_coords(other)
    return f"(sign({side_of_edge(segment, x1, y1)}) * sign({side_of_edge(segment, x2, y2)}))"


def _is_ring_inside(ring: str, other: str) -> str:
    """Check whether `ring` lies inside `other`.

    Rings may touch, so this tests the first vertex or edge midpoint not on the boundary of `other`.
    """
    comparisons = zip(bounds(ring), (">=", ">=", "<=", "<="), bounds(other))
    within_bounds = " AND ".join(" ".join(comparison) for comparison in comparisons)
    midpoint = point("(s.a.x + s.b.x) / 2", "(s.a.y + s.b.y) / 2")
    test_points = (
        f"concat({ring}, transform({ring_vertex_pairs(ring)}, s -> {midpoint}))"
    )
    crossings = ray_crossings(ring_edges(other), "trial.x", "trial.y")
    crossing_count = f"aggregate({test_points}, int(NULL), (known, trial) -> coalesce(known, {crossings}))"
    return f"({ring} != {other} AND {within_bounds} AND {crossing_count} % 2 = 1)"
