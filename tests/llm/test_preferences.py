from pyspark.sql.functions import lit

from rosterlens.llm.preferences import ChatTemplate, format_preferences
from rosterlens.sources.tables import create_local_df

# All chat turns in this file are synthetic test data.
TEMPLATE = ChatTemplate("<", ">", "|")
PROMPT_TURNS = [("system", "Be brief."), ("user", "Héllo 😀")]


def collect_formatted_preferences(spark, chosen, rejected, **options):
    schema = "conv_id long, turn long, role string, text string"
    input_dfs = (create_local_df(spark, rows, schema) for rows in (chosen, rejected))
    input_dfs = (
        df.withColumns({"part": lit(7), "side": lit("x"), "chosen": lit(1)})
        for df in input_dfs
    )
    return sorted(
        format_preferences(*input_dfs, TEMPLATE, **options).collect(),
        key=lambda row: row[:2],
    )


def make_conversation(conv_id, turns):
    return [(conv_id, i, *turn) for i, turn in enumerate(turns)]


def extract_trainable_spans(row, column):
    return [row[column][start:end] for start, end in row[f"{column}_mask"]]


def test_prompt_ends_at_first_differing_turn_and_masks_cover_assistant_turns(spark):
    trailing_turns = [("user", "More"), ("assistant", "<user>no|")]
    chosen = make_conversation(
        1, [*PROMPT_TURNS, ("assistant", "Hi 😀"), *trailing_turns]
    )
    rejected = make_conversation(
        1, [*PROMPT_TURNS, ("assistant", "Go away"), *trailing_turns]
    )
    (row,) = collect_formatted_preferences(spark, chosen[::-1] + chosen[:2], rejected)
    assert (row.n_prompt_turns, row.prompt, row.usable) == (
        2,
        "<system>Be brief.|<user>Héllo 😀|",
        True,
    )
    assert row.chosen == "<assistant>Hi 😀|<user>More|<assistant><user>no||"
    assert extract_trainable_spans(row, "chosen") == ["Hi 😀|", "<user>no||"]
    assert extract_trainable_spans(row, "rejected") == ["Go away|", "<user>no||"]


def test_non_comparable_pairs_are_formatted_but_marked_unusable(spark):
    complete_turns = [*PROMPT_TURNS, ("assistant", "Hi")]
    chosen = [
        row
        for conv_id in (1, 2, 3, 4, None)
        for row in make_conversation(conv_id, complete_turns)
    ]
    rejected = (
        make_conversation(1, complete_turns)
        + make_conversation(2, PROMPT_TURNS)
        + make_conversation(3, [("assistant", "Ho")])
    )
    rows = collect_formatted_preferences(spark, chosen, rejected)
    assert [
        (row.conv_id, row.n_prompt_turns, row.rejected, row.usable) for row in rows
    ] == [
        (1, 3, "", False),
        (2, 2, "", False),
        (3, 0, "<assistant>Ho|", False),
        (4, 0, "", False),
    ]
    assert collect_formatted_preferences(spark, [], []) == []


def test_handles_nulls_and_tied_turn_numbers(spark):
    prompt_rows = [(1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "a")]
    (row,) = collect_formatted_preferences(
        spark,
        [*prompt_rows, (1, 2, "assistant", None)],
        [*prompt_rows[::-1], (1, 2, "assistant", "x" * 500_000)],
    )
    assert (row.prompt, extract_trainable_spans(row, "chosen")) == (
        "<unknown>|<user>a|<user>b|",
        ["|"],
    )
    assert extract_trainable_spans(row, "rejected") == ["x" * 500_000 + "|"]


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(700)]
    chosen = make_conversation(1, turns)
    rejected = make_conversation(
        1, [*turns[:301], ("assistant", "no"), *turns[302:650]]
    )
    (unsplit,) = collect_formatted_preferences(spark, chosen, rejected)
    parts = collect_formatted_preferences(spark, chosen, rejected, turns_per_part=100)
    assert (
        len(parts) == 7
        and all(part.usable for part in parts)
        and unsplit.n_prompt_turns == 301
    )
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    expected = [f"turn {i}|" for i in range(301, 700, 2)]
    assert (
        [text for part in parts for text in extract_trainable_spans(part, "chosen")]
        == extract_trainable_spans(unsplit, "chosen")
        == expected
    )
