"""Column dependencies against a count over every set of columns.  The small tables are made up."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from lakeprep.plans import quality


def every_set(rows, columns, max_error=0.1):
    found, determined = {}, defaultdict(list)
    for size in range(1, len(columns)):
        for chosen in combinations(range(len(columns)), size):
            for a in range(len(columns)):
                if a in chosen or any(set(d) <= set(chosen) for d in determined[a]):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[c] for c in chosen)][row[a]] += 1
                removed = len(rows) - sum(max(g.values()) for g in groups.values())
                if removed <= max_error * len(rows):
                    determined[a].append(chosen)
                    found[",".join(columns[c] for c in chosen), columns[a]] = (pytest.approx(removed / len(rows)), len(groups))
    return found


def results(df):
    return {(r["determinant"], r["dependent"]): (r["error"], r["n_groups"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependencies_of_user_columns(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    columns = ["id", "name", "email", "phone", "address", "age", "create_date"]
    rows = quality.user_records(spark, folder).dropDuplicates(["drop_id", "line_no"]).select(*columns).collect()
    assert results(quality.column_dependencies(spark, folder)) == every_set([tuple(r) for r in rows], columns)
