import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidloom.sources import footers

VALID_SCHEMA = (("id", "bigint"), ("name", "string"))
INVALID_SCHEMAS = [(("id", "bigint"),), (("id", "double"), ("name", "string"))]


@pytest.fixture
def mounted_table(spark, tmp_path):
    """Write ten files with one schema and two with other schemas, and return a ViewFS path only Spark can read."""
    contents = [{"id": [n], "name": ["x" * n]} for n in range(10)] + [
        {"id": [1]},
        {"id": [1.5], "name": ["x"]},
    ]
    for i, columns in enumerate(contents):
        pq.write_table(pa.table(columns), tmp_path / f"{i}.parquet")
    mount = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./table", tmp_path.as_uri()
    )
    return f"viewfs://{mount}/table"


def collect_schemas(spark, path):
    return sorted(
        tuple(columns) for _, columns in footers.read_file_schemas(spark, path)
    )


def test_identical_schemas_are_read_once_on_any_file_system(
    spark, mounted_table, tmp_path
):
    assert (
        collect_schemas(spark, mounted_table)
        == collect_schemas(spark, str(tmp_path))
        == sorted([VALID_SCHEMA, *INVALID_SCHEMAS])
    )


def test_files_too_large_to_fetch_are_still_checked(spark, mounted_table, monkeypatch):
    monkeypatch.setattr(footers, "LARGEST_FETCHED", 0)
    assert collect_schemas(spark, mounted_table) == sorted(
        [VALID_SCHEMA] * 10 + INVALID_SCHEMAS
    )
