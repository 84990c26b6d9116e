"""Work folders follow the input tables, however their folder is named."""

from __future__ import annotations

from sendwise.session import dataset_work_dir


def test_work_folder_changes_with_the_data(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    assert dataset_work_dir(spark, tables) == dataset_work_dir(spark, tables)
    seen = []
    for rows in (10, 1000):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(f"{tables}/numbers.parquet")
        seen.append(dataset_work_dir(spark, f"file://{tables}"))
        assert dataset_work_dir(spark, tables) == dataset_work_dir(spark, f"{tables}/") == seen[-1]
    with open(f"{tables}/more.parquet", "wb") as file:
        file.write(b"x")
    assert len({*seen, dataset_work_dir(spark, f"file://{tables}")}) == 3
