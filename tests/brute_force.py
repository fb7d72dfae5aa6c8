"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from statistics import fmean


def ring_edges(ring):
    return zip(ring, ring[1:] + ring[:1])


def is_valid_point(*coordinates):
    return all(value is not None and math.isfinite(value) for value in coordinates)


def has_valid_geometry(rings):
    if not rings or None in rings:
        return False
    return all(vertex and is_valid_point(*vertex) for ring in rings for vertex in ring)


def covers(rings, x, y):
    """Test whether a point is inside a polygon or on its boundary, using the even-odd rule.

    The result is exact for coordinates with few significant bits.
    """
    if not is_valid_point(x, y) or not has_valid_geometry(rings):
        return False
    inside = False
    for (ax, ay), (bx, by) in (edge for ring in rings for edge in ring_edges(ring)):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if (
            cross == 0
            and min(ax, bx) <= x <= max(ax, bx)
            and min(ay, by) <= y <= max(ay, by)
        ):
            return True
        inside ^= (ay > y) != (by > y) and (cross > 0) == (by > ay)
    return inside


def signed_area(ring):
    """Return the ring's signed area, which is negative for a clockwise ring."""
    translated = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(ax * by - bx * ay for (ax, ay), (bx, by) in ring_edges(translated)) / 2


def perimeter(rings):
    return sum(math.dist(a, b) for ring in rings for a, b in ring_edges(ring))


def distance_to_segment(point, start, end):
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    projection = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - projection * segment)


def parse_decimal(text):
    try:
        return float(text) if re.fullmatch(r"[0-9eE+. -]+", text or "") else None
    except ValueError:
        return None


def parse_time_strict(text, time_format="%m/%d/%Y %I:%M:%S %p"):
    """Parse `text` as a timestamp, returning None unless it round-trips through `time_format`."""
    try:
        timestamp = datetime.strptime(text or "", time_format)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(time_format) == text.upper() else None


def roc_area(scores, labels):
    pairs = list(zip(scores, labels, strict=True))
    negative_scores = sorted(score for score, is_positive in pairs if not is_positive)
    doubled_ranks = (
        bisect_left(negative_scores, s) + bisect_right(negative_scores, s)
        for s, is_positive in pairs
        if is_positive
    )
    return fmean(doubled_ranks) / 2 / len(negative_scores)


def baseline_roc_auc(train, test, *columns):
    """Return the test ROC AUC of predicting the training arrest rate, grouped by `columns`."""
    arrests_by_group = defaultdict(list)
    for row in train:
        arrests_by_group[tuple(row[name] for name in columns)].append(
            row["arrest"] == "true"
        )
    arrest_rates = {
        group_key: fmean(arrests) for group_key, arrests in arrests_by_group.items()
    }
    overall_rate = fmean(row["arrest"] == "true" for row in train)
    scores = [
        arrest_rates.get(tuple(row[name] for name in columns), overall_rate)
        for row in test
    ]
    return roc_area(scores, [row["arrest"] == "true" for row in test])
