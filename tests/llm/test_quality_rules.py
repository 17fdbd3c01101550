import random
import re
from collections import Counter

from starmart.llm import jobs
from starmart.llm.quality_rules import QualityThresholds, apply_quality_rules
from starmart.llm.text_measures import TEXT_METRICS
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql, generate_text
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def reference_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_rules(
    spark, pages: list[tuple], *columns: str, **options
) -> list[tuple]:
    df = create_dataframe(spark, SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    return [
        row[1:]
        for row in collect_sorted_rows(
            apply_quality_rules(df, **options), "doc_id", *columns
        )
    ]


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(4)
    fragments = ["a", "b", "A", "#<", "🙂", " ", " ", " ", "\n", "\r\n", "a b a b "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
    ]
    texts += ["x " * 60_000, f"{generate_text(1, 40_000)}\n{generate_text(1, 7)}"]
    actual = run_quality_rules(spark, [(text, "s") for text in texts], *TEXT_METRICS)
    assert actual == [reference_metrics(text) for text in texts]


def test_base_rules_at_threshold_boundaries(spark):
    repeated = f"{generate_text(1, 5)} {generate_text(1, 5)}"
    texts = [
        generate_text(2, 9),
        generate_text(3, 10),
        f"{repeated} {generate_text(4, 39)}",
        f"{repeated} {generate_text(5, 40)}",
    ]
    actual = run_quality_rules(
        spark, [(text, "s") for text in texts], "base_failed", "kept"
    )
    assert actual == [(True, False), (False, True)] * 2


def test_boilerplate_lines_are_removed_only_when_repeated_within_host(spark):
    footers = ["Page 1 of 20.", "PAGE 7 OF 9", " page 33, of 50\r", "Page 4 of 4!"]
    bodies = [f"{generate_text(n, 12)}\n\n---" for n in range(4)]
    texts = [f"{footer}\n{body}\n{footer}" for footer, body in zip(footers, bodies)]
    pages = [(text, host) for host in ("four", None) for text in texts]
    pages += [(text, "three") for text in texts[:3]] + [(texts[0], "copies")] * 9
    actual = run_quality_rules(
        spark, pages, "clean_text", "n_removed_lines", "n_removed_words", "kept"
    )
    assert actual[:8] == [(body, 2, 8, True) for body in bodies] * 2
    assert actual[8:] == [(text, 0, 0, True) for text, _ in pages[8:]]


def test_boilerplate_line_must_exceed_host_percentage_threshold(spark, many_partitions):
    extra_lines = ["on ten"] * 10 + ["on eleven"] * 11 + [""] * 79
    pages = [
        (f"{generate_text(n, 12)}\n{line}", "s") for n, line in enumerate(extra_lines)
    ]
    actual = run_quality_rules(
        spark, pages, "n_removed_lines", limits=QualityThresholds(line_percent=10)
    )
    assert actual == [(line == "on eleven",) for line in extra_lines]


def test_long_repeated_line_is_removed_from_large_host_regardless_of_percentage(
    spark, many_partitions
):
    footer = "All rights reserved."
    passage = generate_text(10_001, 60)
    quote = generate_text(10_002, 8)
    # Each line appears in under 1% of the host's documents. A single variant with unusual
    # whitespace must not affect whether the line is removed.
    removed = [footer] * 21 + ["Allrightsreserved"]
    retained = [f"{quote}\n{quote}"] * 20 + ["Thank you."] * 28 + ["Thank you !"]
    extra_lines = removed + retained + [""] * 2950
    bodies = [generate_text(n, 80) for n in range(len(extra_lines))]
    texts = [f"{body}\n{line}" for body, line in zip(bodies, extra_lines)]
    short_bodies = [generate_text(5000 + n, 4) for n in range(21)]
    pages = [
        (text, "large")
        for text in [*texts, *(f"{body}\n{passage}" for body in short_bodies)]
    ]
    unchanged_pages = [(texts[len(removed)], "large")] * 30 + [(texts[0], "other")]
    assert run_quality_rules(spark, pages + unchanged_pages, "clean_text", "kept") == [
        *((text, True) for text in bodies[: len(removed)] + texts[len(removed) :]),
        *((body, False) for body in short_bodies),
        *((text, True) for text, _ in unchanged_pages),
    ]


def test_documents_too_short_after_boilerplate_removal_are_flagged_depleted(spark):
    short_line = generate_text(100, 12)
    long_line = generate_text(101, 100)
    cases = [(short_line, 0), (short_line, 9), (short_line, 10), (short_line, 50)]
    cases += [(long_line, 10), (long_line, 24), (long_line, 25), (long_line, 200)]
    pages = [
        (f"{line}\n{generate_text(n, word_count)}", "s")
        for n, (line, word_count) in enumerate(cases)
    ]
    actual = run_quality_rules(spark, pages, "base_failed", "depleted", "kept")
    assert actual == ([(False, True, False)] * 2 + [(False, False, True)] * 2) * 2


def test_preserves_all_rows_and_passthrough_columns(spark):
    schema = f"{SCHEMA}, document int, row int, `a.b` int, Kept string, n_words string"
    text = generate_text(1, 10)
    rows = [(1, text, "s", 2, 3, 4, "x", "y")] * 2 + [(None, None, None)]
    result_df = apply_quality_rules(create_dataframe(spark, schema, rows))
    columns = ("doc_id", "document", "row", "`a.b`", "kept", "n_words", "clean_text")
    assert collect_sorted_rows(result_df, *columns) == [
        *[(1, 2, 3, 4, True, 10, text)] * 2,
        (None, None, None, None, False, 0, ""),
    ]
    assert run_quality_rules(spark, []) == []


def test_sample_matches_sql_without_python_udfs(spark, larger_dir):
    result_df = jobs.check_quality_rules(spark, larger_dir)
    assert_matches_sql(result_df, jobs.check_quality_rules, larger_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
