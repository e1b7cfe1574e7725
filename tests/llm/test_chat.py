"""Tests for chat formatting. All conversations are synthetic, including those that imitate template markers."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from shelfcast.cluster import create_small_df
from shelfcast.llm import chat, production, queries
from shelfcast.llm.chat_template import ChatTemplate
from shelfcast.llm.tokenization import Tokens
from tests.llm.samples import to_multiset, generate_text, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate(reserved=("<|endoftext|>",))
FRAGMENTS = [
    *TEMPLATE.controls,
    *"<[\\/]>s \né",
    "INST]",
    "/s>",
    "<\\s>",
    "[\\\\INST]",
    "[IN\\ST]",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS),
    max_size=6,
)

ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why is the sky blue?\n\n"),
    (1, 2, "assistant", " Scattering. 東京 🙂\n\n"),
    (1, 10, "assistant", "C:\\new \\[INST] <|endoftext|>"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>[REPLY] ok <"),
    (2, 2, "assistant", "\\/s> and on"),
    (3, None, "assistant", "last"),
    (3, 0, None, "whose?"),
    (3, 1, "assistant", None),
    (3, 2, "assistant", "twice"),
    (3, 2, "assistant", "twice"),
    (3, 2, "assistant", "a tie"),
    (3, 3, "tool[END]", ""),
    (4, 0, "user", "no reply"),
    (5, 0, "assistant", generate_text(1, 400_000)),
    (None, 1, "assistant", "of no conversation"),
    (None, None, None, None),
    *(
        (6, turn, ("user", "assistant")[turn % 2], generate_text(turn, 30))
        for turn in range(300)
    ),
]


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) pairs for each conversation ID."""
    sorted_rows = sorted(
        (str(conv_id), turn is None, turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    return {
        conv_id: [row[3:5] for row in turns]
        for conv_id, turns in groupby(sorted_rows, lambda row: row[5])
    }


def expected_digests(rows):
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], len(
            TEMPLATE.render(turns)[0]
        )


@pytest.fixture(scope="module")
def vocabulary():
    return production.resolve_vocabulary_path(production.CHAT_VOCABULARY)


@pytest.fixture(scope="module")
def turns(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("chat") / "turns")
    turns_df = add_conflicting_columns(
        create_small_df(spark, ROWS, SCHEMA)
    ).withColumns({"part": lit(7), "before": lit("own")})
    turns_df.repartition(4).write.parquet(path)
    return spark.read.parquet(path)


@settings(deadline=None, max_examples=500)
@given(TURNS)
def test_render_round_trips_and_prevents_marker_injection(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.turns_of(rendered)) == turns
    for (_, text), (start, stop, _) in zip(turns, spans):
        assert TEMPLATE.unescaped(rendered[start:stop]) == text
        assert not any(control in rendered[start:stop] for control in TEMPLATE.controls)


def test_render_matches_hand_computed_example():
    rendered, spans = TEMPLATE.render(
        [("user", "a\\b </s>"), ("assistant", "<\\/s>"), ("tool", "7")]
    )
    assert (
        rendered
        == "<s>[INST]a\\b <\\/s>[/INST][REPLY]<\\\\/s></s>[ROLE]tool[/ROLE]7[END]"
    )
    assert spans == [(9, 18, 25), (32, 38, 42), (59, 60, 65)]


@pytest.mark.parametrize(
    "choice",
    [
        {"escape": "/"},
        {"start": "[INST]"},
        {"reserved": ("x[",)},
        {"reserved": ("a</s>b",)},
        {"start": "<"},
    ],
)
def test_rejects_ambiguous_template(choice):
    with pytest.raises(ValueError):
        ChatTemplate(**choice)


@given(
    st.lists(st.integers(0, 30), min_size=2, unique=True),
    st.lists(st.integers(0, 30), max_size=8),
)
def test_span_overlap_mask_matches_brute_force(token_bounds, span_bounds):
    token_bounds = np.sort(token_bounds)
    spans = np.array(sorted(span_bounds)[: len(span_bounds) // 2 * 2], int).reshape(
        -1, 2
    )
    # Two tokens share each offset range, as can happen with a multi-byte character.
    starts = token_bounds[:-1].repeat(2)
    stops = token_bounds[1:].repeat(2)
    expected = [
        any(max(start, low) < min(stop, high) for low, high in spans)
        for start, stop in zip(starts, stops)
    ]
    assert (
        chat.span_overlap_mask(Tokens(starts, starts, stops, None), spans).tolist()
        == expected
    )


def test_edge_case_turns_round_trip_with_loss_on_assistant_text_only(turns):
    assert to_multiset(queries.conversation_digests(turns)) == to_multiset(
        expected_digests(ROWS)
    )


@pytest.mark.parametrize("learn_closers", [False, True])
def test_token_ids_and_loss_masks_match_per_segment_encoding(
    spark, turns, vocabulary, learn_closers
):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.add_special_tokens(TEMPLATE.marker_strings)
    formatter = chat.ChatFormatter(spark, vocabulary, learn_closers=learn_closers)
    actual = {
        row.conv_id: row
        for row in formatter.format(turns.where("conv_id in (1, 2, 4)")).collect()
    }
    assert len(actual) == 3
    for conv_id, row in actual.items():
        segments = [(TEMPLATE.start, False)]
        for role, text in group_turns_by_conversation(ROWS)[conv_id]:
            (opener, closer), in_loss = TEMPLATE.markers[role], role == "assistant"
            segments += (
                (opener, False),
                (TEMPLATE.escaped(text), in_loss),
                (closer, in_loss and learn_closers),
            )
        expected = [
            (token, in_loss)
            for text, in_loss in segments
            for token in tokenizer.encode(text).ids
        ]
        assert (
            list(zip(np.frombuffer(row.ids, "<u4"), row.loss_mask, strict=True))
            == expected
            and row.part is None
        )
        spans = zip(np.frombuffer(row.starts, "<u4"), np.frombuffer(row.stops, "<u4"))
        assert list(spans) == tokenizer.encode(row.text).offsets


def test_skewed_conversation_is_split_losslessly_across_tasks(
    spark, turns, vocabulary, monkeypatch
):
    monkeypatch.setattr(chat, "_BYTES_PER_TASK", 1 << 20)
    formatter = chat.ChatFormatter(spark, vocabulary)
    formatted = formatter.format(turns, part_bytes=5000)
    parts = (
        formatted.where("conv_id = 6")
        .withColumn("task", spark_partition_id())
        .orderBy("part")
        .collect()
    )
    (unsplit,) = formatter.format(turns.where("conv_id = 6")).collect()
    assert (
        max(len(part.text) for part in parts) < 5500
        and len({part.task for part in parts}) > 1
    )
    assert "".join(part.text for part in parts) == unsplit.text
    assert [
        b"".join(part[name] for part in parts) for name in ("ids", "loss_mask")
    ] == [unsplit.ids, unsplit.loss_mask]
    assert to_multiset(
        chat.compute_digests(formatter.read_back(formatted))
    ) == to_multiset(expected_digests(ROWS))


def test_empty_input_returns_empty_result_with_expected_schema(turns):
    actual = queries.conversation_digests(turns.limit(0))
    columns = "n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint"
    assert (
        actual.isEmpty()
        and actual.schema.simpleString() == f"struct<conv_id:bigint,{columns}>"
    )
