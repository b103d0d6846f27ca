import random
import re

import regex

from rosterlens.llm import queries
from rosterlens.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.corpora import distinct_documents, documents, rank
from tests.support import assert_same_rows


def split_sentences(text):
    boundary_pattern = r"(?:[.!?][^ \t-\r\p{L}\p{N}]{0,4}[ \t-\r]|[。！？]+|[^ \t-\r][ \t\v\f\r]*\n)[ \t-\r]*"
    ends = [match.end() for match in regex.finditer(boundary_pattern, text)]
    return [
        text[start:end]
        for start, end in zip([0, *ends], [*ends, len(text)])
        if start < end
    ]


def extract_spans(text):
    normalized = [
        re.sub(r"\s", "", sentence.lower(), flags=re.ASCII)
        for sentence in split_sentences(text)
    ]
    # Any 50 sentences meet the 50-character minimum, so wider spans are covered by their subspans.
    widths = range(1, 51)
    spans = [
        (start, tuple(normalized[start : start + width]))
        for width in widths
        for start in range(len(normalized) - width + 1)
    ]
    return [
        (start, span)
        for start, span in spans
        if len("".join(span)) >= (50 if len(span) >= 3 else 150)
    ]


def brute_force_sentence_dedup(rows):
    occurrences = {}
    for doc_id, text in distinct_documents(rows):
        for start, span in extract_spans(text):
            occurrences.setdefault(span, []).append((rank(doc_id), start))
    for doc_id, text, _ in rows:
        text = text or ""
        duplicates = [
            (start, span)
            for start, span in extract_spans(text)
            if min(occurrences[span]) < (rank(doc_id), start)
        ]
        removed_indices, sentences = {
            start + offset for start, span in duplicates for offset in range(len(span))
        }, split_sentences(text)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield doc_id, len(sentences), len(removed_indices), len(text) - len(
            deduped_text
        ), deduped_text


def test_query_matches_brute_force_dedup(spark, corpus):
    data_dir, rows = corpus
    expected = list(brute_force_sentence_dedup(rows))
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_sentences(spark, data_dir), expected)


def test_removes_only_later_occurrences_of_complete_spans(spark):
    rows = [
        (2, "Before it. Pi is 3.14!  IS IT?\nYes... After it."),
        (1, "Pi is 3.14! Is it? Yes..."),
        (3, "Pi is 3.14! Is it? No."),
        (4, " One. Two. Three. Four. One. Two. Three."),
        (5, "A. B. C. A. B. C."),
    ]
    result_df = remove_repeated_sentences(
        documents(spark, rows), min_span_chars=10
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == dict(rows) | {
        2: "Before it. After it.",
        4: " One. Two. Three. Four. ",
    }


def test_removes_entire_duplicate_passage_of_short_sentences(spark):
    # This 60-word passage of exclamations is synthetic test data.
    passage = (
        "".join(f"Go{i}!! Stop now{i}.\n" for i in range(19))
        + "Quite unmistakably. O! "
    )
    rows = [
        (1, passage),
        (2, passage),
        (3, f"Before it. {passage}After it."),
        (4, "Go0!! Stop now0.\nGo1!! So."),
    ]
    result_df = remove_repeated_sentences(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == dict(rows) | {2: "", 3: "Before it. After it."}


def test_short_line_excerpts_match_brute_force_dedup(spark):
    rng = random.Random(5)
    lines = [
        rng.choice("abcdef") * rng.choice([1, 1, 2, 3, 8, 30]) + "\n"
        for _ in range(1500)
    ]
    texts = [
        "".join(lines[start : start + rng.randint(1, 40)])
        for start in rng.choices(range(len(lines)), k=120)
    ]
    texts += ["x\n" * 49, "x\n" * 49, "y\n" * 50, "y\n" * 50]
    rows = [(i, text, "web") for i, text in enumerate(texts)]
    assert_same_rows(
        remove_repeated_sentences(documents(spark, rows)),
        brute_force_sentence_dedup(rows),
    )


def test_handles_long_sentences_closing_quotes_and_full_width_punctuation(spark):
    long_sentence = "word " * 40 + "end. "
    quoted_text = '"Go." (He went.) "Why?!" '
    cjk_text = "春天来了。花开了！你来吗？"
    rows = [
        (1, long_sentence),
        (2, f"So. {long_sentence}Done."),
        (3, quoted_text),
        (4, quoted_text + "Well"),
        (5, cjk_text),
        (6, cjk_text + "好"),
    ]
    result_df = remove_repeated_sentences(
        documents(spark, rows), min_span_chars=10
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == dict(rows) | {
        2: "So. Done.",
        4: "Well",
        6: "好",
    }


def test_handles_very_long_sentence_and_empty_table(spark):
    text = "a.b" * 200_000
    assert remove_repeated_sentences(documents(spark, [(1, text)])).collect() == [
        (1, 1, 0, 0, text)
    ]
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
