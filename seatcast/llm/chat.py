"""Turn conversations into one training example per reply, in DataFrame functions alone."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.words import text_or_empty
from seatcast.operators.frames import require_columns
from seatcast.operators.ranking import so_far


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``opening``, role, ``divider``, text and ``closing``.

    A marker inside a role or text gets a backslash behind its ``<``, or one more if it has some.
    All other text stays as it is.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "A template needs three different markers of the form <name>"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"<{self._before_a_name()}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\{self._before_a_name()}", "<")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of ``role`` and ``text``."""

        def turn(written: Column) -> Column:
            body = F.substr(written, F.lit(len(self.opening) + 1))
            role, text = (
                F.substring_index(body, self.divider, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), ""), turn
        )

    def _before_a_name(self) -> str:
        names = "|".join(rf"\Q{marker[1:]}\E" for marker in astuple(self))
        return rf"(?=\\*+(?:{names}))"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    train_on_closing: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Make every reply an example whose ``text`` holds all turns up to and including it.

    Only that reply is trainable: ``loss_length`` code points from ``loss_start``, counted from 0.
    Examples also have their ``conv_id`` and ``n_turns``, which orders them. Turns behind the last
    reply teach nothing; ``keep_unanswered`` gives them a final example with an empty mask.

    Turns are ordered by ``turn``, null last, and ties by role and text. Null roles and texts are
    empty, repeated rows are repeated turns, and rows without a ``conv_id`` belong to no
    conversation. Other columns are ignored. The turns are shuffled once, and what a task holds at a
    time is no more than the conversation's last example.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    opening, divider, closing = map(F.lit, astuple(template))
    rows = rows.withColumn("body", template.escape(F.col("text"))).withColumn(
        "written",
        F.concat(opening, template.escape(F.col("role")), divider, "body", closing),
    )

    earlier = so_far(["conv_id"], [F.asc_nulls_last("turn"), "role", "text"])
    place = F.struct(
        F.row_number().over(earlier).alias("n_turns"),
        F.sum(F.length("written")).over(earlier).cast("int").alias("end"),
        F.length("body").alias("body_length"),
        (F.col("role") == trained_role).alias("is_reply"),
    )
    placed = rows.select("conv_id", place.alias("place"), "written")
    in_order = F.sort_array(F.collect_list(F.struct("place.n_turns", "written")))
    conversations = placed.groupBy("conv_id").agg(
        F.array_join(in_order["written"], "").alias("whole"),
        F.collect_list("place").alias("places"),
    )

    def ends_example(turn: Column) -> Column:
        return turn.is_reply | (
            F.lit(keep_unanswered) & (turn.n_turns == F.size("places"))
        )

    ends = conversations.select(
        "conv_id", "whole", F.inline(F.filter("places", ends_example))
    )
    body_start = F.col("end") - len(template.closing) - F.col("body_length")
    trained = F.col("body_length") + (len(template.closing) if train_on_closing else 0)
    return ends.select(
        "conv_id",
        "n_turns",
        F.left("whole", "end").alias("text"),
        F.when(F.col("is_reply"), body_start)
        .otherwise(F.col("end"))
        .alias("loss_start"),
        F.when(F.col("is_reply"), trained).otherwise(0).alias("loss_length"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read each conversation back from its examples, to compare with where it came from.

    ``turns_sha256`` digests the roles and texts of the longest example, each followed by a line
    break. ``loss_sha256`` digests all trainable text in order. ``formatted_chars`` is the length
    of all examples together.
    """
    masked = F.substr("text", F.col("loss_start") + 1, "loss_length")
    targets = F.collect_list(
        F.struct("n_turns", template.unescape(masked).alias("target"))
    )
    gathered = examples.groupBy("conv_id").agg(
        template.parse(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(F.sort_array(targets)["target"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
