"""A small synthetic town dataset with permits covering different geocoding outcomes."""

from pathlib import Path

from tests.support import (
    RUN_AT,
    box_ring_wkt,
    make_open_master_permits,
    permit,
    polygon_wkt,
    make_shape_rows,
    site,
    write_input,
)

TOWN = {
    "base_permit": [
        permit(1),  # geocoded by address
        permit(2, addr_number="14"),  # geocoded by parcel
        permit(3, addr_number="16", parcel_no="P9"),  # no address or parcel match
        permit(
            4, addr_number="18"
        ),  # rejected because its site has a null y coordinate
        permit(5),  # not open
        permit(6),  # geocoded by address
    ],
    "master_permit": make_open_master_permits(1, 2, 3, 4, 6),
    "address_site": [site(1, 10.0, 20.0), site(2, 30.0, None, house="18")],
    "parcel_shape": make_shape_rows(
        {"P1": [polygon_wkt(box_ring_wkt(100, 100, 104, 104)), "POLYGON ((100 100, 1"]}
    ),
}
LOT = polygon_wkt(box_ring_wkt(100, 100, 104, 104))
SHIFTED = polygon_wkt(box_ring_wkt(200, 100, 204, 104))
SITE_COORDINATES = {"x": 10.0, "y": 20.0, "address_x": 10.0, "address_y": 20.0}


def make_geocoded_permit(
    base_id: int, pin: str, house_number: str = "14", **overrides
) -> dict:
    """Build a permit with an up-to-date geocode at the centroid of `LOT`."""
    coordinates = {"x": 102.0, "y": 102.0, "parcel_x": 102.0, "parcel_y": 102.0}
    geocode_metadata = {
        "geocoded_parcel": pin,
        "geocoded_address": f"{house_number}-OAK-TOWN32001",
        "geocoded_at": RUN_AT,
    }
    return permit(
        base_id,
        addr_number=house_number,
        parcel_no=pin,
        **coordinates | geocode_metadata | overrides,
    )


def write_town(folder: Path, **table_overrides: list[dict]) -> str:
    return write_input(folder, **TOWN | table_overrides)
