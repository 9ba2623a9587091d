"""Ring and polygon expressions, built as SQL strings so that they can be nested inside lambdas.

Arguments are column names or other SQL expressions. A ring is a closed array of `struct<x, y>`.
"""


def consecutive_pairs(items: str, first_field: str, second_field: str) -> str:
    """Pair each array element with the next, returning an array of structs with the given field names."""
    return f"""transform(slice({items}, 2, size({items})),
                         (successor, place) -> struct({items}[place] AS {first_field}, successor AS {second_field}))"""


def interpolate(start: str, end: str, fraction: str) -> str:
    """Interpolate linearly, returning exact values at both endpoints."""
    return f"IF({fraction} = 1, {end}, {start} + {fraction} * ({end} - {start}))"


def cross_product(a: str, b: str, c: str) -> str:
    """Return twice the signed area of a triangle, positive if the path a, b, c turns left."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def signed_area(ring: str) -> str:
    """Return the signed area of a ring, positive for counterclockwise winding."""
    triangle = cross_product(f"{ring}[0]", f"{ring}[corner - 1]", f"{ring}[corner]")
    return f"aggregate(sequence(2, size({ring}) - 2), 0D, (total, corner) -> total + {triangle}) / 2"


def area_and_centroid(rings: str) -> str:
    """Return a polygon's area and centroid as `struct<area, x, y>`, subtracting its holes from its shell.

    Each ring is summed by fan triangulation. Moments are computed relative to the polygon's first vertex,
    because products of raw map coordinates would lose most of their precision.
    """
    origin = f"{rings}[0][0]"
    zero = "struct(0D AS area, 0D AS x, 0D AS y)"
    vertices = ("ring[0]", "ring[i - 1]", "ring[i]")
    sum_x, sum_y = (
        " + ".join(f"({vertex}.{axis} - {origin}.{axis})" for vertex in vertices)
        for axis in "xy"
    )
    triangles = f"""transform(sequence(2, size(ring) - 2),
        i -> struct({cross_product(*vertices)} / 2 AS area, ({sum_x}) / 3 AS x, ({sum_y}) / 3 AS y))"""
    ring_moments = f"""aggregate({triangles}, {zero},
        (m, t) -> struct(m.area + t.area AS area, m.x + t.area * t.x AS x, m.y + t.area * t.y AS y),
        m -> struct(m.area, m.x, m.y, IF(ring_no = 0, 1, -1) * sign(m.area) AS sign))"""
    return f"""aggregate(transform({rings}, (ring, ring_no) -> {ring_moments}), {zero},
        (m, r) -> struct(m.area + r.sign * r.area AS area, m.x + r.sign * r.x AS x, m.y + r.sign * r.y AS y),
        m -> struct(m.area, {origin}.x + try_divide(m.x, m.area) AS x, {origin}.y + try_divide(m.y, m.area) AS y))"""


def bounds(points: str) -> list[str]:
    """Return the bounding box of an array of points as the columns `xmin`, `ymin`, `xmax` and `ymax`."""
    return [
        f"array_{agg}({points}.{axis}) AS {axis}{agg}"
        for agg in ("min", "max")
        for axis in "xy"
    ]


def drop_consecutive_duplicates(points: str) -> str:
    """Remove points that are equal to the previous point."""
    return (
        f"filter({points}, (point, place) -> place = 0 OR point != {points}[place - 1])"
    )


def any_boxes_overlap(boxes: str) -> str:
    """Check whether any two boxes in an array of `bounds` structs have overlapping interiors. Compares all pairs."""
    overlap = " AND ".join(
        f"p.{axis}min < q.{axis}max AND q.{axis}min < p.{axis}max" for axis in "xy"
    )
    return f"size(filter({boxes}, (p, i) -> exists(slice({boxes}, 1, i), q -> {overlap}))) > 0"


def projection_fraction(x: str, y: str, a: str, b: str) -> str:
    """Project (x, y) onto the edge from `a` to `b` and return its fractional position, clamped to [0, 1]."""
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    projection = f"try_divide(({x} - {a}.x) * {dx} + ({y} - {a}.y) * {dy}, {dx} * {dx} + {dy} * {dy})"
    return f"least(1D, greatest(0D, {projection}))"


def edge_distance(x: str, y: str, a: str, b: str) -> str:
    """Return the distance from (x, y) to the closest point on the edge from `a` to `b`."""
    fraction = projection_fraction(x, y, a, b)
    return f"hypot({x} - {a}.x - {fraction} * ({b}.x - {a}.x), {y} - {a}.y - {fraction} * ({b}.y - {a}.y))"
