from pyspark.sql import functions as F

from paxledger.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    physical_plan,
    with_conflicting_columns,
    make_documents_df,
)

NOTICE = "All rights reserved."


def test_line_in_three_documents_is_kept_only_in_last_document(spark):
    texts = [
        f"a\n{NOTICE}\nb\n{NOTICE}",
        f" \t{NOTICE.upper()}\r",
        f"{NOTICE}\n\n{NOTICE}\n",
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, texts)),
        [(0, "a\nb", 4, 2), (1, "", 1, 1), (2, texts[2], 4, 0)],
    )


def test_keeps_short_rare_and_differently_accented_lines(spark):
    short_line = "é" * 19
    rare_line = "only two documents have this"
    texts = [
        f"{short_line}\n{rare_line}\n{rare_line}\n{rare_line}\n{'É' * 20}",
        f"{short_line}\n{rare_line}\n{'é' * 20}",
        f"{short_line}\n{'é' * 20}\n {rare_line}",
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, texts)).select("doc_id", "text"),
        enumerate(texts),
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, NOTICE),
        (1, NOTICE),
        (1, f"x\n{NOTICE}"),
        (None, NOTICE),
        (2, NOTICE),
        (2, NOTICE),
    ]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, [*rows, (3, None), (4, "")])),
        [
            *[(1, "", 1, 1), (2, NOTICE, 1, 0)] * 2,
            *[(1, "x", 2, 1), (None, "", 1, 1), (3, None, 1, 0), (4, "", 1, 0)],
        ],
    )


def test_handles_long_text_and_line_shared_by_all_documents(spark):
    texts = [
        f"{NOTICE}\nkept\n" * 100_000,
        *(f"{NOTICE}\n{n // 3:020}" for n in range(3000)),
    ]
    deduped_df = drop_repeated_lines(documents(spark, texts))
    assert deduped_df.filter("doc_id = 0").first().text == "kept\n" * 100_000
    assert deduped_df.agg(F.sum("n_dropped")).first()[0] == 100_000 + 2999 + 2000


def test_handles_extra_columns_and_empty_input(spark):
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(documents(spark, [NOTICE] * 3), "N_LINES")
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    assert {row[2:-1] for row in deduped_df.collect()} == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES) + (1,)
    }
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_physical_plan_has_no_python_udfs(spark, set_conf):
    set_conf("spark.sql.maxPlanStringLength", 100_000)
    plan = physical_plan(drop_repeated_lines(documents(spark, [NOTICE] * 3)))
    assert "Arrow" not in plan and "Python" not in plan
