"""Merge boundary fragments into rings. The traversal is sequential, so it runs in a Python UDF."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.session import register_module_by_value

register_module_by_value(__name__)

# A point this close to the line between its neighbours is an artifact of edge splitting, not a true vertex.
COLLINEAR_TOLERANCE = 3e-8

_FRAGMENTS_SCHEMA = "array<struct<head bigint, tail bigint, points array<struct<x double, y double, is_junction boolean>>>>"


class _Point(NamedTuple):
    x: float
    y: float
    is_junction: bool


class _PathFragment(NamedTuple):
    head: int | None
    tail: int | None
    points: list[_Point]


def merge_path_fragments(fragments_col: str) -> Column:
    """Merge an array of path fragments wherever one's `tail` matches another's `head`.

    Closed paths are returned as simple closed rings, marked by a NULL head and tail. Open paths
    are returned as longer fragments, which a later call can merge further.
    """

    @F.arrow_udf(_FRAGMENTS_SCHEMA)
    def merge_udf(groups: pa.Array) -> pa.Array:
        point_type = pa.struct(
            {"x": pa.float64(), "y": pa.float64(), "is_junction": pa.bool_()}
        )
        fragment_type = pa.struct(
            {"head": pa.int64(), "tail": pa.int64(), "points": pa.list_(point_type)}
        )
        return pa.array(
            [list(_chain_fragments(group.as_py())) for group in groups],
            pa.list_(fragment_type),
        )

    return merge_udf(fragments_col)


def _chain_fragments(fragments: list[dict]) -> Iterator[_PathFragment]:
    unvisited = {fragment["head"]: fragment for fragment in fragments}
    tails = {fragment["tail"] for fragment in fragments}
    open_ends_first = sorted(unvisited, key=lambda head: head in tails)
    for head in open_ends_first:
        points, tail = [], head
        while fragment := unvisited.pop(tail, None):
            points += [_Point(**point) for point in fragment["points"]]
            tail = fragment["tail"]
        if tail != head:
            yield _PathFragment(head, tail, points)
        elif points:
            rings = map(_normalize_ring, _split_into_simple_loops(points))
            yield from (
                _PathFragment(None, None, ring) for ring in rings if len(ring) > 3
            )


def _split_into_simple_loops(closed_path: list[_Point]) -> Iterator[list[_Point]]:
    """Split a closed path at each repeated vertex, such as where a hole touches its shell."""
    path, index_by_point = [], {}
    for point in closed_path + closed_path[:1]:
        start = index_by_point.get(point, len(path))
        if path[start : start + 1] == [point]:
            yield path[start:]
            del path[start:]
        index_by_point[point] = len(path)
        path.append(point)


def _normalize_ring(loop: list[_Point]) -> list[_Point]:
    """Rotate a loop to start and end at its smallest (x, y) point, and drop collinear points that are not junctions."""
    start = loop.index(min(loop))
    ring: list[_Point] = []
    for point in loop[start:] + loop[: start + 1]:
        while (
            len(ring) > 1
            and not ring[-1].is_junction
            and _is_collinear(ring[-2], ring[-1], point)
        ):
            ring.pop()
        ring.append(point)
    return ring


def _is_collinear(a: _Point, b: _Point, c: _Point) -> bool:
    incoming = complex(b.x - a.x, b.y - a.y)
    outgoing = complex(c.x - b.x, c.y - b.y)
    turn = outgoing * incoming.conjugate()
    return turn.real > 0 and abs(turn.imag) <= COLLINEAR_TOLERANCE * abs(
        incoming + outgoing
    )
