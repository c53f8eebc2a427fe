"""Landed records read the same from Parquet and from JSON Lines."""

from snapdiff import schemas
from snapdiff.operators import lineage
from snapdiff.plans import monitors
from snapdiff.sources.landed import LandedTables


def test_json_lines_and_parquet_give_the_same_alerts(spark, data_dir, tmp_path):
    parquet_root = f"{data_dir}/odd"
    json_root = str(tmp_path / "json")
    parquet = LandedTables(spark, parquet_root)
    for table in schemas.LANDED:
        parquet.read(table).write.json(f"{json_root}/{table}.json")
    as_json = LandedTables(spark, json_root, fmt="json")

    def alerts(tables):
        runs = lineage.lineage(tables.poll_runs)
        return sorted(tuple(r) for r in monitors.all_alerts(tables, runs).collect())

    from_parquet = alerts(parquet)
    assert from_parquet and alerts(as_json) == from_parquet
