"""Convert between well-known text (WKT) and nested arrays.

A *shape* is an array of polygons, a polygon is an array of rings (its shell, then its holes) and a
ring is a closed array of `struct<x, y>` points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex grammar for 2D polygons. Every quantifier is possessive, so input of any
# length is validated in one pass and without recursion.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_POLYGON = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_SHAPE = rf"(?i)\A\s*+(?:POLYGON{_POLYGON}|MULTIPOLYGON\s*+\({_POLYGON}(?:,{_POLYGON})*+\)\s*+)\z"
_KEYWORD = r"(?i)\A\s*+(?:MULTI)?+POLYGON(?!\p{L})"

# Capture the body of a single polygon or ring. Both patterns assume well-formed WKT.
_POLYGON_BODY = r"\(((?:[\s,]*+\([^()]++\))++)"
_RING_BODY = r"\(([^()]++)"

_IS_FINITE = "greatest(abs(p.x), abs(p.y)) < double('inf')"


def parse_wkt(wkt: str) -> Column:
    """Parse the `wkt` column into a shape. Return NULL unless it has closed rings of finite points."""
    coordinates = (
        r"CAST(regexp_extract_all(ring_text, r'[^\s,]++', 0) AS ARRAY<DOUBLE>)"
    )
    points = (
        "transform(sequence(1, size(xy), 2), i -> struct(xy[i - 1] AS x, xy[i] AS y))"
    )
    rings = f"""transform(
        transform(regexp_extract_all(polygon_text, r'{_RING_BODY}'), ring_text -> {coordinates}), xy -> {points})"""
    shape = f"transform(regexp_extract_all({wkt}, r'{_POLYGON_BODY}'), polygon_text -> {rings})"
    is_valid = f"forall(flatten(parsed), ring -> ring[0] = element_at(ring, -1) AND forall(ring, p -> {_IS_FINITE}))"
    return F.expr(
        f"IF({wkt} RLIKE r'{_SHAPE}', get(filter(array({shape}), parsed -> {is_valid}), 0), NULL)"
    )


def salvage_wkt(wkt: str) -> Column:
    """Parse malformed WKT into a shape on a best-effort basis. Return NULL if nothing is recoverable.

    A point is accepted only if followed by a comma or closing parenthesis, since its digits may otherwise be
    truncated. Z coordinates are ignored. Rings with at least three distinct points are closed and kept.
    """
    point_pattern = (
        rf"(?:\A|,)\s*+({_NUMBER})\s++({_NUMBER})(?:\s++{_NUMBER})*+\s*+(?=[,)])"
    )
    x, y = (
        f"CAST(regexp_extract_all(text, r'{point_pattern}', {group}) AS ARRAY<DOUBLE>)"
        for group in (1, 2)
    )
    points = f"filter(zip_with({x}, {y}, (x, y) -> struct(x AS x, y AS y)), p -> {_IS_FINITE})"
    rings = rf"transform(regexp_extract_all(polygon_text, r'\(([^()]++\)?+)(?!\()'), text -> {points})"
    polygons = (
        rf"transform(split({wkt}, r'(?<=\))\s*+\)\s*+,'), polygon_text -> {rings})"
    )
    closed_ring = (
        "IF(ring[0] = element_at(ring, -1), ring, concat(ring, array(ring[0])))"
    )
    shape = f"""transform(filter({polygons}, rings -> size(array_distinct(get(rings, 0))) > 2),
        rings -> transform(filter(rings, ring -> size(array_distinct(ring)) > 2), ring -> {closed_ring}))"""
    return F.expr(f"get(filter(array({shape}), saved -> size(saved) > 0), 0)")


def wkt_status(wkt: str, parsed: str) -> Column:
    """Classify WKT as `ok`, `null`, `empty`, `unsupported` or `malformed`. `parsed` is NULL where parsing failed."""
    return F.expr(rf"""CASE WHEN {parsed} IS NOT NULL THEN 'ok'
                  WHEN {wkt} IS NULL THEN 'null'
                  WHEN {wkt} NOT RLIKE r'{_KEYWORD}' THEN 'unsupported'
                  WHEN {wkt} RLIKE r'{_KEYWORD}\s*+EMPTY\s*+\z' THEN 'empty'
                  ELSE 'malformed' END""")


def is_unreadable(status: str = "status") -> Column:
    """Check whether a parse status requires quarantine. NULL and empty shapes are not errors."""
    return F.col(status).isin("unsupported", "malformed")


def is_multipolygon(wkt: str) -> Column:
    """Check whether the WKT starts with the MULTIPOLYGON keyword."""
    return F.col(wkt).rlike(r"(?i)\A\s*+MULTI")


def polygon_wkt(rings: str) -> Column:
    """Serialize a polygon as POLYGON WKT."""
    return F.expr(f"'POLYGON ' || {_polygon_text(rings)}")


def multipolygon_wkt(shape: str) -> Column:
    """Serialize a shape as MULTIPOLYGON WKT."""
    return F.expr(
        f"'MULTIPOLYGON ' || {_format_list(shape, 'part', _polygon_text('part'))}"
    )


def ring_wkt(ring: str) -> Column:
    """Serialize a ring as a parenthesized list of points."""
    return F.expr(_ring_text(ring))


def _polygon_text(rings: str) -> str:
    return _format_list(rings, "points", _ring_text("points"))


def _ring_text(ring: str) -> str:
    return _format_list(ring, "p", "p.x || ' ' || p.y")


def _format_list(items: str, item_var: str, item_expr: str) -> str:
    return (
        f"'(' || array_join(transform({items}, {item_var} -> {item_expr}), ', ') || ')'"
    )
