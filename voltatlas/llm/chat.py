"""Convert conversations with any number of speakers into chat transcripts, one per participant.

In each transcript, the participant's turns take the assistant role and are the only ones included in the
loss. All other participants are rendered as named users. Transcripts use the ChatML special tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltatlas.operators.keyed import join_lookup
from voltatlas.operators.ordered import PrecedingSum, apply_window_functions
from voltatlas.storage.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"

_ASSISTANT_HEADER = f"{START}assistant\n"


def rotate_perspectives(
    turns: DataFrame, system_role: str = "system", part_chars: int = 2**20
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text``, ``loss_spans`` and ``loss_chars``.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and ``role``, which identifies the speaker. Every role except
    ``system_role`` is a participant. ``loss_spans`` is the loss mask: the code point ranges ``[start, stop)``
    of the participant's messages, including their end tokens. Transcripts longer than ``part_chars`` are
    split into parts at turn boundaries, so row size does not grow with conversation length.

    Turns are ordered by turn, role and text, nulls last, and duplicate rows are preserved. Null text is
    treated as empty. A null role is an unnamed user and gets no transcript. Null ``conv_id`` values form one
    conversation. A conversation without participants is rendered once, with a null perspective. Special
    tokens in messages and names are escaped by inserting a space, and line breaks in names become spaces.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    speakers = turns.filter(F.col("role") != system_role).select(
        "conv_id", F.col("role").alias("perspective")
    )
    perspectives = join_lookup(
        _split_conversations(turns, system_role, part_chars),
        materialize(speakers.distinct()),
        ["conv_id"],
    )

    def is_assistant_turn(turn: Column) -> Column:
        return turn["role"] == F.col("perspective")

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.when(is_assistant_turn(turn), _ASSISTANT_HEADER).otherwise(
                turn["header"]
            ),
            turn["message"],
            F.lit("\n"),
        )

    def compute_loss_span(turn: Column, assistant_turn_idx: Column) -> Column:
        # Offsets assume user headers, so adjust for the header replaced in each preceding assistant turn.
        shift = (
            assistant_turn_idx * (len(_ASSISTANT_HEADER) - F.length(turn["header"]))
            - F.col("turns")[0]["before"]
        )
        start = turn["before"] + shift + len(_ASSISTANT_HEADER)
        return F.struct(
            start.alias("start"), (start + F.length(turn["message"])).alias("stop")
        )

    rendered = perspectives.select(
        "conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.transform(F.filter("turns", is_assistant_turn), compute_loss_span).alias(
            "loss_spans"
        ),
    )
    loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return rendered.withColumn("loss_chars", loss_chars)


def _split_conversations(
    turns: DataFrame, system_role: str, part_chars: int
) -> DataFrame:
    """Return ``conv_id``, ``part`` and its ordered ``turns``, with every participant formatted as a user."""
    role = F.col("role")
    named_user = F.concat_ws(
        " name=", F.lit("user"), F.translate(_escape_special_tokens(role), "\r\n", "  ")
    )
    header = F.concat(
        F.lit(START),
        F.when(role == system_role, "system").otherwise(named_user),
        F.lit("\n"),
    )
    message = F.concat_ws("", _escape_special_tokens(F.col("text")), F.lit(END))

    with_lengths = turns.withColumn("chars", F.length(header) + F.length(message) + 1)
    order_by = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    with_offsets = apply_window_functions(
        with_lengths, ["conv_id"], order_by, before=PrecedingSum("chars")
    ).fillna({"before": 0})
    turn = F.struct("before", "role", header.alias("header"), message.alias("message"))
    grouped_by_part = with_offsets.groupBy(
        "conv_id", F.floor(F.col("before") / part_chars).alias("part")
    )
    return grouped_by_part.agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))
