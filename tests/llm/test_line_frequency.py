import random
import re
from collections import Counter

from rosterlens.llm import queries
from rosterlens.llm.line_frequency import QualityThresholds, evaluate_quality
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows


def compute_text_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def brute_force_line_filter(rows):
    def normalize_lines(text):
        stripped_lines = (
            re.sub(r"[\W_]", "", line) for line in (text or "").lower().split("\n")
        )
        return [re.sub("[0-9]+", "0", line) for line in stripped_lines if line]

    doc_frequency = Counter(
        (source, line)
        for _, text, source in set(rows)
        for line in set(normalize_lines(text))
    )
    for doc_id, text, source in rows:
        removed_lines = [
            line for line in normalize_lines(text) if doc_frequency[source, line] > 5
        ]
        is_mostly_boilerplate = 2 * len("".join(removed_lines)) > len(
            "".join(normalize_lines(text))
        )
        *counts, failed = compute_text_metrics(text or "")
        yield doc_id, *counts, failed, not failed and not is_mostly_boilerplate, len(
            removed_lines
        )


def test_metrics_and_quality_flags_match_brute_force(spark, corpus):
    folder, rows = corpus
    assert_same_rows(
        queries.line_quality(spark, folder).drop("removed_share", "depleted"),
        brute_force_line_filter(rows),
    )


def test_boilerplate_is_counted_per_host_and_per_document(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 80).replace("\n", " ") for _ in range(8)]
    terms = generate_text(rng, 20).replace("\n", " ")
    rows = [
        (i, f"Page {i * 7} -- HOME\n{bodies[i]}\n\n{terms}", None) for i in range(3)
    ]
    rows += [
        (3, f"page 1: home\n{bodies[3]}", "other"),
        (4, f"{terms}\nand a little", None),
    ]
    rows += [(5, f"Again\n{bodies[5]}\nAgain\nAgain", None)] * 3
    thresholds = QualityThresholds(max_documents=2, min_words=10)
    actual_df = evaluate_quality(documents(spark, rows), limits=thresholds).select(
        "doc_id", "text", "depleted", "kept"
    )
    expected = [(i, bodies[i] + "\n", False, True) for i in range(3)] + [
        (4, "and a little", True, False)
    ]
    assert_same_rows(
        actual_df,
        expected + [(*row[:2], False, True) for row in rows if row[0] in (3, 5)],
    )

    lenient_df = evaluate_quality(
        documents(spark, rows), limits=thresholds._replace(max_share_of_host=0.7)
    )
    assert (
        lenient_df.filter("doc_id = 0").first().text == f"Page 0 -- HOME\n{bodies[0]}\n"
    )


def test_long_line_threshold_does_not_scale_with_host_size(spark):
    rng = random.Random(3)
    footer, rare_line = (generate_text(rng, 60).replace("\n", " ") for _ in range(2))
    # Cases are (text, document count, lines removed, kept). The relative threshold for this 20,000-document host is 20.
    cases = [
        (footer, 6, 1, False),
        (rare_line, 5, 0, True),
        ("a" * 31, 6, 1, False),
        ("b" * 30, 6, 0, False),
    ]
    cases += [("Thank you", 20, 0, False), ("Home", 21, 1, False)]
    pages = [
        (text, n_removed, is_kept)
        for text, count, n_removed, is_kept in cases
        for _ in range(count)
    ]
    filler_df = spark.range(len(pages), 20_000).selectExpr(
        "id AS doc_id",
        "translate(string(id), '0123456789', 'klmnopqrst') AS text",
        "'web' AS source",
    )
    docs_df = (
        documents(spark, [(i, page[0]) for i, page in enumerate(pages)])
        .select(filler_df.columns)
        .union(filler_df)
    )
    expected = [(i, *page[1:]) for i, page in enumerate(pages)] + [
        (i, 0, False) for i in range(len(pages), 20_000)
    ]
    assert_same_rows(
        evaluate_quality(docs_df).select("doc_id", "n_removed_lines", "kept"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
