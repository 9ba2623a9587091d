"""Tests for incremental centroid updates as shapes are replaced and deleted."""

import random

from lotline.geometry.tiles import TILE_SIZE
from lotline.plans.geocode import run_geocoding
from lotline.plans.parcel_layer import ParcelLayer
from lotline.sources.schemas import SHAPE_EDIT
from tests.support import (
    assert_matches_sql,
    box_ring_wkt,
    make_df,
    polygon_wkt,
    ring_wkt,
    make_shape_rows,
    collect_sorted_tuples,
    write_input,
)
from tests.town import write_town


def make_shape_edit(
    shape_id: int, version: int, pin: str | None = None, wkt: str | None = None
) -> dict:
    return {
        "shape_id": shape_id,
        "version": version,
        "pin": pin,
        "wkt": wkt,
        "deleted": wkt is None,
    }


def test_centroids_match_full_recompute_after_random_edits_across_tile_borders(
    spark, tmp_path, outputs
):
    rng = random.Random(2)

    def make_random_polygon(size: int) -> str:
        x, y = (
            rng.randrange(-2 * size, size) + rng.choice([0, TILE_SIZE]) for _ in "xy"
        )
        shell_and_hole = box_ring_wkt(x, y, x + size, y + size), box_ring_wkt(
            x + 1, y + 1, x + size / 2, y + size / 3
        )
        return polygon_wkt(
            *rng.choice(
                [
                    shell_and_hole,
                    [ring_wkt((x, y), (x + size, y + 7), (x + 3, y + size))],
                    [box_ring_wkt(x, y, x, y)],
                ]
            )
        )

    shape_rows = make_shape_rows(
        {
            f"P{i}": [make_random_polygon(rng.choice([50, 3000])) for _ in range(4)]
            for i in range(12)
        }
    )
    parcel_layer = ParcelLayer(
        outputs, write_input(tmp_path / "in", parcel_shape=shape_rows)
    )
    latest_edits = {
        row["shape_id"]: make_shape_edit(version=0, **row) for row in shape_rows
    }
    for version, sizes in ((2, [50, 3000, 3000, 100_000]), (1, [50, 3000])):
        wkt_by_id = {
            shape_id: make_random_polygon(rng.choice(sizes))
            for shape_id in rng.sample(range(60), 24)
        }
        wkt_by_id |= dict(zip(wkt_by_id, [None] * 6 + ["POINT (1 2)"]))
        edits = [
            make_shape_edit(shape_id, version, f"P{rng.randrange(14)}", wkt)
            for shape_id, wkt in wkt_by_id.items()
        ]
        parcel_layer.apply(make_df(spark, SHAPE_EDIT, edits + edits[:5]))
        latest_edits |= {
            row["shape_id"]: row
            for row in edits
            if latest_edits.get(row["shape_id"], row)["version"] <= version
        }
        stored_centroids = outputs.keyed("parcel_centroids").read().drop("union_area")
        snapshot_dir = write_input(
            tmp_path / f"version {version}", parcel_shape=latest_edits.values()
        )
        assert_matches_sql(stored_centroids, snapshot_dir, "stream_parcel_centroids")
    assert not outputs.keyed("parcel_tiles").read().filter("tile.level > 0").isEmpty()


def test_edits_recompute_only_affected_tiles_and_later_runs_use_edited_layer(
    spark, tmp_path, outputs, tiny_buckets
):
    def read_last_upsert(table_name: str, *columns: str) -> list[tuple]:
        table = outputs.keyed(table_name)
        return collect_sorted_tuples(table.read_part(table.parts[-1]), *columns)

    lot_wkt = polygon_wkt(box_ring_wkt(100, 100, 104, 104))
    road_wkts = [
        polygon_wkt(box_ring_wkt(i * TILE_SIZE + 10, 10, i * TILE_SIZE + 30, 20))
        for i in range(101)
    ]
    shape_rows = make_shape_rows(
        {
            "P1": [lot_wkt, lot_wkt],
            "gone": [lot_wkt],
            "road": road_wkts,
            "P2": [lot_wkt],
        }
    )
    input_dir = write_town(tmp_path / "in", parcel_shape=shape_rows)
    parcel_layer = ParcelLayer(outputs, input_dir)
    edits = [
        make_shape_edit(1, 1, "P1", polygon_wkt(box_ring_wkt(104, 100, 108, 104))),
        make_shape_edit(3, 1),
        make_shape_edit(104, 1),
    ]
    parcel_layer.apply(make_df(spark, SHAPE_EDIT, edits))
    assert read_last_upsert("parcel_tiles", "pin", "tile.col") == [
        ("P1", 0),
        ("gone", 0),
        ("road", 100),
    ]
    assert read_last_upsert("parcel_centroids", "pin") == [
        ("P1",),
        ("gone",),
        ("road",),
    ]
    centroids = outputs.keyed("parcel_centroids")
    expected = [("P1", 104, 2), ("P2", 102, 1), ("road", 49.5 * TILE_SIZE + 20, 100)]
    assert collect_sorted_tuples(centroids.read(), "pin", "x", "n_shapes") == expected

    ParcelLayer(outputs, input_dir).apply(
        make_df(spark, SHAPE_EDIT, [*edits, make_shape_edit(3, 0, "gone", lot_wkt)])
    )
    assert outputs.keyed("parcel_centroids").version == centroids.version
    assert collect_sorted_tuples(
        run_geocoding(spark, input_dir, outputs.folder).filter("base_id = 2"), "x"
    ) == [(104,)]
