"""Text deduplication keeps first occurrences, removes later ones and reports the exact removed spans."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logwake.llm import plans
from logwake.llm.repeated_text import RepeatConfig, drop_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    get_physical_plan,
    random_text,
    table,
    split_words,
)

LINE_UNITS = RepeatConfig(min_words=1, passage_words=None)


def assert_removed_spans_match(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected_text = text
        for start, end in reversed(row.removed):
            expected_text = expected_text[:start] + expected_text[end:]
        assert row.text == expected_text
        assert row.removed_chars == len(text or "") - len(expected_text or "")


def word_ngrams(text: str | None, n: int) -> list[str]:
    words = split_words((text or "").lower())
    return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def find_duplicate_word_positions(texts: list[str], n: int) -> list[set[int]]:
    """Return each text's word positions that fall in a previously seen line or n-gram, using a sequential scan."""
    seen_lines, first_seen, result = set(), {}, []
    for index, text in enumerate(texts):
        duplicate_positions, position = set(), 0
        for line in text.lower().split("\n"):
            key = tuple(split_words(line))
            if key in seen_lines:
                duplicate_positions.update(range(position, position + len(key)))
            seen_lines.add(key)
            position += len(key)
        for position, ngram in enumerate(word_ngrams(text, n)):
            if first_seen.setdefault(ngram, (index, position)) <= (index, position - n):
                duplicate_positions.update(range(position, position + n))
        result.append(duplicate_positions)
    return result


def test_normalises_lines_and_keeps_first_occurrence(spark):
    texts = [
        "Héllo World\nown ﬁrst\n\nhéllo world",
        "é😀\n  HÉLLO \t world\r\nown second",
    ]
    texts += ["own first", "x\n\nown second\ny"]
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts), LINE_UNITS))
    assert [row.text for row in rows] == [
        "Héllo World\nown ﬁrst",
        "é😀\n  own second",
        "",
        "x\n\ny",
    ]
    assert_removed_spans_match(rows, texts)


def test_line_deduplication_matches_python_reference(spark, sample):
    texts = [document["text"] for document in sample]
    seen = set()
    expected = []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if (
                split_words(line)
                and (key := tuple(split_words(line.lower()))) not in seen
            ):
                seen.add(key)
                expected[-1].append(split_words(line))
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts), LINE_UNITS))
    assert [
        [split_words(line) for line in row.text.split("\n") if split_words(line)]
        for row in rows
    ] == expected


@pytest.mark.parametrize(("kind", "gap"), [("line", "\n"), ("paragraph", "\n\n")])
def test_removes_duplicate_lines_and_paragraphs_of_any_length(spark, kind, gap):
    repeated_units = [random_text(n_words, n_words) for n_words in (1, 2, 9, 35)]
    texts = [
        gap.join(repeated_units),
        *(
            gap.join([f"a{i}", unit, f"b{i}", f"a{i}"])
            for i, unit in enumerate(repeated_units)
        ),
    ]
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts), RepeatConfig(kind)))
    assert [row.text for row in rows] == [
        texts[0],
        *(f"a{i}{gap}b{i}" for i in range(len(repeated_units))),
    ]
    assert_removed_spans_match(rows, texts)


def test_pipeline_stage_removes_short_duplicate_lines(spark, data_dir):
    rows = collect_sorted_by_id(
        corpus_pipeline.cut_repeated_text(
            spark, table(spark, ["Menu\none", "Menu\ntwo", "menu"]), data_dir
        )
    )
    assert [row.text for row in rows] == ["Menu\none", "two"]


def test_paragraph_deduplication_follows_custom_rank(spark):
    texts = ["a b\nc\n\nd", "a\nb c\n \ne\nd", "d"]
    rank = F.when(F.col("doc_id") < 2, -F.col("doc_id"))
    rows = collect_sorted_by_id(
        remove_repeats(table(spark, texts), RepeatConfig("paragraph", 1, None), rank)
    )
    assert [row.text for row in rows] == ["d", texts[1], ""]


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_phrases(spark):
    passage = random_text(0, 50)
    multiline_passage = "\n".join(random_text(seed, 10) for seed in range(100, 106))
    texts_with_passage = [
        f"{random_text(seed, 20 + seed)} {passage} {random_text(-seed - 500, 30)}"
        for seed in range(1, 40)
    ]
    phrases = f"clean Home page {random_text(0, 35)} end"
    texts = [
        f"Home page\n{passage}\n{multiline_passage}",
        f"a\n{passage}\nb",
        f"c\n{multiline_passage}\nd",
        f"Home page\n{phrases}",
    ]
    texts += texts_with_passage
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts)))
    assert [row.text for row in rows[:4]] == [texts[0], "a\nb", "c\nd", phrases]
    for row, text in zip(rows[4:], texts_with_passage):
        ((start, end),) = row.removed
        assert (
            text[start:end].strip() in passage
            and len(split_words(text[start:end])) >= RepeatConfig().min_words
        )
    assert_removed_spans_match(rows, texts)


def test_removed_spans_match_exact_passage_boundaries(spark):
    source_words = split_words(random_text(0, 4000))
    passages = [" ".join(source_words[100 * i + 7 : 101 * i + 57]) for i in range(30)]
    contexts = [
        (random_text(100 + i, 1 + i), random_text(200 + i, 30 - i)) for i in range(30)
    ]
    texts = [
        " ".join(source_words),
        *(
            f"{prefix} {passage} {suffix}"
            for passage, (prefix, suffix) in zip(passages, contexts)
        ),
    ]
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts)))
    assert [row.text for row in rows] == [texts[0], *map(" ".join, contexts)]
    assert_removed_spans_match(rows, texts)


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(1, 100_000)} and {random_text(1, 60)} again",
    ]
    rows = collect_sorted_by_id(remove_repeats(table(spark, texts)))
    assert_removed_spans_match(rows, texts)
    assert rows[-2].text == " ".join(["ab"] * RepeatConfig().min_words)
    assert rows[-1].text == f"{random_text(1, 100_000)} and again"


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents = [(1, "a\nb"), (1, "a\nb"), (2, "b"), (3, None), (4, ""), (None, "a\nc")]
    documents_df = spark.createDataFrame(
        [(*document, None, None) for document in documents], DOCUMENTS_SCHEMA
    )
    documents_df = documents_df.withColumns(
        {name: F.lit(0) for name in ("place", "digests", "removed")}
    )
    assert [
        row.text
        for row in collect_sorted_by_id(remove_repeats(documents_df, LINE_UNITS))
    ] == ["a\nb", "a\nb", "", None, "", "c"]
    deduplicated_df = drop_repeats(documents_df, LINE_UNITS)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        (row.doc_id, row.removed) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(1, 0), (1, 0), (3, 0), (4, 0), (None, 0)]
    assert remove_repeats(documents_df.limit(0)).collect() == []


def test_plan_removes_all_long_duplicates_and_preserves_unique_text(
    spark, data_dir, sample
):
    rows = collect_sorted_by_id(plans.repeated_text(spark, data_dir))
    texts = [document["text"] for document in sample]
    assert_removed_spans_match(rows, texts)
    first_seen = {}
    for row in rows:
        for position, ngram in enumerate(word_ngrams(row.text, 50)):
            doc_id, start = first_seen.setdefault(ngram, (row.doc_id, position))
            assert doc_id == row.doc_id and position < start + 50
    assert set(word_ngrams(" ".join(row.text for row in rows), 1)) == set(
        word_ngrams(" ".join(texts), 1)
    )
    for row, text, required_removals, allowed_removals in zip(
        rows,
        texts,
        find_duplicate_word_positions(texts, 50),
        find_duplicate_word_positions(texts, 36),
    ):
        actual_removals = {
            position
            for start, end in row.removed
            for position in range(
                len(split_words(text[:start])), len(split_words(text[:end]))
            )
        }
        assert required_removals <= actual_removals <= allowed_removals


def test_highly_compressible_digests_are_not_broadcast(spark):
    text = random_text(0, 2000)
    result_df = remove_repeats(table(spark, [text] * 200))
    assert [row.text for row in collect_sorted_by_id(result_df)] == [text] + [""] * 199
    assert "Broadcast" not in get_physical_plan(result_df)
