import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.prefix_sums import greatest, running_totals, summed


@pytest.mark.parametrize("levels", [["a"], ["a", "b"], ["a", "b", "c"]])
@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_equals_one_pass_over_the_sorted_rows(spark, levels, descending, inclusive):
    r = random.Random(5)
    some = lambda n: r.choice([None, *range(n)])
    rows = [(some(3), some(4), some(3), some(3), i, r.choice([None, *range(50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, a int, b int, c int, i int, v int")
    order = [c for c in ("a", "b", "c", "i") if c not in levels]
    got = running_totals(df, ["k"], levels, order, {"total": summed(F.lit(2)), "top": greatest("v")}, descending, inclusive)

    low = lambda v: (v is not None, v or 0)
    names = dict(zip("kabciv", range(6)))
    expected, state = set(), {}
    for row in sorted(rows, key=lambda x: [low(x[names[c]]) for c in [*levels, *order]], reverse=descending):
        total, top = state.get(row[0], (0, None))
        after = total + 2, max((v for v in (top, row[5]) if v is not None), default=None)
        expected.add((*row, *(after if inclusive else (total, top))))
        state[row[0]] = after
    assert {tuple(x) for x in got.collect()} == expected


def test_no_rows(spark):
    df = spark.createDataFrame([], "k int, a int, i int")
    assert running_totals(df, ["k"], ["a"], ["i"], {"n": summed(F.lit(1))}).count() == 0
