import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import samples, settings
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest sample of documents and labels, plus edge-case texts with unique IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    source_dir = samples("sf0.001")
    table = pq.read_table(source_dir / "documents.parquet")
    edge_cases = [
        dict(zip(table.column_names, (10**6 + i, *row[1:])))
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)]),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(source_dir / "labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def planned_as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing, which hide how small test tables are partitioned."""
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {coalesce_key: "false", broadcast_key: "-1"}):
        yield
