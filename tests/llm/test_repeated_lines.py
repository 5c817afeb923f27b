import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, split

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import documents, random_text
from tickloom.llm.repeated_lines import remove_repeated_runs, dedup_lines


def reference_dedup(rows, min_lines, min_words):
    """Track every run of lines that meets either size threshold and remove later occurrences."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        raw_lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(raw_lines)
            if line.strip()
        ]
        deleted_line_nos = set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                    if run in seen:
                        deleted_line_nos.update(
                            range(non_blank[first][0], non_blank[last][0] + 1)
                        )
                    seen.add(run)
        remaining_lines = [
            line
            for line_no, line in enumerate(raw_lines)
            if line_no not in deleted_line_nos
        ]
        result.append((doc_id, [line for line in remaining_lines if line.strip()]))
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 8), (1, 50), (5, 14)])
def test_remove_repeated_runs_matches_reference(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        " ",
        *(random_text(rng, n_words) for n_words in (1, 1, 2, 3, 4, 5, 9)),
    ]

    def random_line():
        return (
            random_text(rng, 2)
            if rng.random() < 0.1
            else rng.choice(common_lines) + rng.choice(["", " \r"])
        )

    rows = [
        (n, "\n".join(random_line() for _ in range(rng.randrange(30))))
        for n in range(80)
    ]
    deduplicated = remove_repeated_runs(documents(spark, rows), min_lines, min_words)
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    assert_rows_equal(
        deduplicated.select("doc_id", non_blank_lines),
        reference_dedup(rows, min_lines, min_words),
    )


def test_edge_case_rows(spark):
    passage = random_text(random.Random(0), 50)
    short_passage = passage.rpartition(" ")[0]
    cases = [
        ((None, f"x\n{passage}"), f"x\n{passage}"),
        ((1, f"a\n\nb\nc\n{passage}\n{short_passage}"), f"a\n\nb\nc\n{short_passage}"),
        (
            (2, f"\n{short_passage}\n\na\nb\n\n\nc\n\nend\n"),
            f"\n{short_passage}\n\n\nend\n",
        ),
        ((3, None), None),
        ((4, ""), ""),
        ((5, "p\nq\nr"), "p\nq\nr"),
        ((5, "p\nq\nr"), "p\nq\nr"),
        ((6, "again\n" * 30_000 + "last"), "again\nlast"),
    ]
    docs = documents(spark, [*(row for row, _ in cases), (7, "p\nq\nr\n")])
    expected = documents(spark, [(row[0], text) for row, text in cases])
    docs, expected = (
        df.withColumn("n_chars", length("text")) for df in (docs, expected)
    )
    assert_tables_equal(dedup_lines(docs), expected)


def test_empty_table(spark):
    assert_tables_equal(dedup_lines(documents(spark, [])), documents(spark, []))
