"""Streams equal their batch jobs, whatever the split of the input into arriving files, and
across a stop and restart from the checkpoint."""
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from litspark.plans import pages as PP
from litspark.plans import retry as PRT
from litspark.streaming import pages as SP
from litspark.streaming import state as SS


def land(table, folder, parts, seed):
    """Write the rows of ``table`` to ``parts`` files in ``folder`` in a shuffled order, with
    one extra copy of a few rows (stored twice, as a harvester may do)."""
    rows = table.to_pylist()
    rng = random.Random(seed)
    rng.shuffle(rows)
    rows += rows[:3]
    size = -(-len(rows) // parts)
    folder.mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            path = folder / f"part-{i:03d}.parquet"
            pq.write_table(type(table).from_pylist(chunk, schema=table.schema), path)
            files.append(path)
    return files


def split_in_two(files, later):
    """Move the second half of the files away, to land them after a restart."""
    later.mkdir(parents=True, exist_ok=True)
    moved = []
    for f in files[len(files) // 2:]:
        target = later / f.name
        f.rename(target)
        moved.append((target, f))
    return moved


def as_set(df, key):
    return sorted(repr(tuple(r)) for r in df.orderBy(*key).collect())


@pytest.fixture()
def pages_table(sf001):
    return pq.read_table(f"{sf001}/harvest_pages.parquet")


def test_stream_works_equals_batch_across_restart(spark, sf001, tmp_path, pages_table):
    landing = tmp_path / "landing"
    files = land(pages_table, landing, 6, seed=1)
    moved = split_in_two(files, tmp_path / "later")
    root = str(tmp_path / "out")
    SP.stream_works(spark, sf001, source=str(landing), max_files_per_trigger=1, root=root)
    for src, dst in moved:
        src.rename(dst)
    got = SP.stream_works(spark, sf001, source=str(landing), max_files_per_trigger=1, root=root)
    want = PP.unify_providers(spark, sf001)
    assert got.count() == want.count()
    assert as_set(got, ["fetch_id", "pos"]) == as_set(want, ["fetch_id", "pos"])
    rejected = spark.read.parquet(f"{root}/quarantine")
    assert as_set(rejected, ["fetch_id"]) == as_set(PP.reject_bad_pages(spark, sf001),
                                                    ["fetch_id"])


def test_stream_resume_state_equals_batch(spark, sf001, tmp_path, pages_table):
    landing = tmp_path / "landing"
    files = land(pages_table, landing, 5, seed=2)
    moved = split_in_two(files, tmp_path / "later")
    root = str(tmp_path / "out")
    SS.stream_resume_state(spark, sf001, source=str(landing), max_files_per_trigger=2, root=root)
    for src, dst in moved:
        src.rename(dst)
    got = SS.stream_resume_state(spark, sf001, source=str(landing), max_files_per_trigger=2,
                                 root=root)
    assert as_set(got, ["request_id"]) == as_set(PP.resume_harvest(spark, sf001), ["request_id"])


def test_stream_retry_outcomes_equals_batch(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/fetch_attempts.parquet")
    landing = tmp_path / "landing"
    rows = table.to_pylist()
    random.Random(3).shuffle(rows)          # attempts of one fetch land in different files
    landing.mkdir()
    for i in range(4):
        pq.write_table(type(table).from_pylist(rows[i::4], schema=table.schema),
                       landing / f"part-{i}.parquet")
    root = str(tmp_path / "out")
    got = SS.stream_retry_outcomes(spark, sf001, source=str(landing), max_files_per_trigger=1,
                                   root=root)
    assert as_set(got, ["fetch_id"]) == as_set(PRT.retry_outcomes(spark, sf001), ["fetch_id"])
    again = SS.stream_retry_outcomes(spark, sf001, source=str(landing), root=root)
    assert again.count() == got.count()


def test_late_pages_and_late_requests_are_taken_up(spark, sf001, tmp_path, pages_table):
    """A first page that arrives late moves ranks; a request that arrives late has a position."""
    data = tmp_path / "data"
    data.mkdir()
    requests = pq.read_table(f"{sf001}/search_requests.parquet")
    pq.write_table(pq.read_table(f"{sf001}/provider_registry.parquet"), data / "provider_registry.parquet")
    pq.write_table(requests.slice(0, 60), data / "search_requests.parquet")
    late = pc.equal(pages_table["page_no"], 0)
    pq.write_table(pages_table.filter(pc.invert(late)), data / "harvest_pages.parquet")
    PP.ingest_saved_pages(spark, str(data))
    root = str(tmp_path / "positions")
    SS.stream_resume_state(spark, str(data), root=root)

    pq.write_table(requests, data / "search_requests.parquet")
    pq.write_table(pages_table, data / "harvest_pages.parquet")
    spark.catalog.clearCache()
    works = PP.ingest_saved_pages(spark, str(data))
    keys = works.select("request_id", "rank").collect()
    assert len(set(keys)) == len(keys)
    assert sorted(keys) == sorted(PP.cap_per_request(spark, str(data)).select("request_id", "rank").collect())
    got = SS.stream_resume_state(spark, str(data), root=root)
    assert {r.request_id for r in got.collect()} == {r.request_id for r in PP.resume_harvest(spark, str(data)).collect()}
