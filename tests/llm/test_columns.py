"""Test the shared array expressions against pure Python reference implementations."""

import random
from itertools import accumulate, groupby

from pyspark.sql.functions import col, lit

from shelfledger.llm import columns
from shelfledger.llm.sampling import bounded_sample
from shelfledger.operators.rows import create_report_df


def test_prefix_sums_across_array_lengths(spark):
    arrays = [[(7 * i) % 5 for i in range(size)] for size in (*range(20), 64, 65, 1000)]
    df = create_report_df(spark, [(values,) for values in arrays], "values array<int>")
    for values, sums in df.select(
        "values", columns.prefix_sums(col("values"))
    ).collect():
        assert sums == list(accumulate(values))


def test_merged_and_complement_spans_are_maximal_runs(spark):
    rng = random.Random(0)
    starts = [rng.choices(range(26), k=rng.randrange(7)) for _ in range(60)]
    cases = [
        ([{"start": s, "end": s + rng.randint(1, 5)} for s in case],) for case in starts
    ]
    spans, length = col("spans"), lit(30)
    result_df = create_report_df(
        spark, cases, "spans array<struct<start:int,end:int>>"
    ).select(
        spans,
        columns.merge_spans(spans, length),
        columns.complement_spans(spans, length),
    )
    for input_spans, covered, uncovered in result_df.collect():
        runs = {True: [], False: []}
        for in_span, run in groupby(
            range(30), lambda i: any(a <= i < b for a, b in input_spans)
        ):
            positions = list(run)
            runs[in_span].append((positions[0], positions[-1] + 1))
        assert (covered, uncovered) == (runs[True], runs[False])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single, multi = (
        set(bounded_sample(spark.range(0, 5000, 1, n), 100).collect()) for n in (1, 7)
    )
    assert single == multi and 70 <= len(single) <= 100
    assert bounded_sample(spark.range(30), 100).count() == 30
