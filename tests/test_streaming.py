"""Streams end equal to the batch answers, whatever the micro-batches and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from medgraph.operators.graph import relationships
from medgraph.streaming import expired_edges
from tests.oracle import assert_matches_sql, normalized

SQL_JOBS = [
    (expired_edges.stream_expired_edges, expired_edges.STREAM_EXPIRED_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_final_result_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_final_result_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def _split_in_arrival_order(src: str, dest: str, parts: int = 5, order: str = "line_id"):
    """Write the table as ``parts`` files of consecutive lines, oldest first."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    return [(f"{dest}/part-{i:04d}.parquet", table.slice(i * step, step)) for i in range(parts)]


def _publish(files, start=0):
    for i, (path, table) in enumerate(files):
        pq.write_table(table, path + ".tmp")
        os.replace(path + ".tmp", path)
        t = time.time() + start + i
        os.utime(path, (t, t))


def _rows(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()])
