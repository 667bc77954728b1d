"""Apply a chat template to multimodal conversations for training, using only SQL expressions.

A turn is rendered as ``<|turn|>role<|content|>content</s>``, with its parts separated by newlines. Text is inlined,
while an image, audio clip or document becomes a placeholder such as ``<|image|>``, which a data loader later expands
into the recorded number of tokens. Control tokens in the text are escaped to prevent turn injection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.corpus import or_empty
from touchmark.llm.expressions import bind, running_totals, span, substrings

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"

SEGMENT_TURNS = 1024

# Matches what follows the opening bracket of a control token, from this template or reserved by common tokenizers.
_CONTROL_TOKEN_SUFFIX = r"\\*+(?:\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Insert a backslash after the opening bracket of each control token, even if it is already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_SUFFIX})", "$1")


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a plain-text turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as a struct of ``text`` and, for attachments, ``kind``, ``uri`` and the ``tokens`` count.

    Override a ``visit_`` method to support another model. An attachment whose size is missing counts as one token.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``; an unknown or null type is treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return self._flat(
            escape(or_empty(part["text"])), F.lit(None), F.lit(None), F.lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        patches = F.ceil(part["width"] / self.patch_pixels) * F.ceil(
            part["height"] / self.patch_pixels
        )
        return self.attachment("image", part, patches)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, part["pages"].cast("bigint") * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, token_count: Column) -> Column:
        """Build the placeholder struct for an attachment that expands to ``token_count`` tokens (at least one)."""
        return self._flat(
            F.lit(f"<|{kind}|>"),
            F.lit(kind),
            part["uri"],
            F.greatest(token_count, F.lit(1)),
        )

    @staticmethod
    def _flat(*fields: Column) -> Column:
        return F.struct(*fields).cast(
            "struct<text: string, kind: string, uri: string, tokens: bigint>"
        )


def _render_turn_fragments(
    turn: Column, visitor: PartVisitor, trained_role: str
) -> Column:
    """Render a turn as an array of fragments, each with ``text``, a ``trained`` flag and an optional ``attachment``."""

    def make_fragment(text: Column, is_trained: Column, attachment: Column) -> Column:
        return F.struct(
            text.alias("text"),
            is_trained.alias("trained"),
            attachment.alias("attachment"),
        )

    def make_markup(text: Column) -> Column:
        return make_fragment(text, F.lit(False), F.lit(None))

    def make_part_fragments(part: Column, index: Column) -> Column:
        is_text = part["kind"].isNull()
        is_trained = is_text & (turn["role"] == trained_role)
        fragment = make_fragment(
            part["text"], is_trained, F.when(~is_text, part.dropFields("text"))
        )
        return F.array(make_markup(F.when(index > 0, "\n").otherwise("")), fragment)

    parts = F.flatten(
        F.transform(F.transform(turn["parts"], visitor.visit), make_part_fragments)
    )
    header = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(CONTENT))
    return F.concat(
        F.array(make_markup(header)), parts, F.array(make_markup(F.lit(END)))
    )


def get_segment_index(turn_column: str, segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the conversation ``segment`` index for a turn number."""
    return F.floor(F.col(turn_column) / segment_turns).alias("segment")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render each conversation as a single string with a loss mask and a list of attachments.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``). Other columns
            are ignored.
        visitor: Renders parts as text and placeholders.
        trained_role: The role whose text contributes to the training loss.
        segment_turns: Turn numbers per segment. Longer conversations are split across rows to bound row and task
            size.

    Returns:
        One row per ``conv_id`` and ``segment``, with the ``text``, the ``loss_spans`` (``start`` and exclusive ``end``,
        in code points) of the trained role's text parts, the ordered ``attachments`` (``kind``, ``uri``, ``tokens`` and
        placeholder ``offset``) and their total ``attachment_tokens``. Null roles, texts and parts are treated as empty,
        and text is never truncated. Turns with a null number come last, in the null segment. Ties are ordered by role
        and content, and duplicate rows are kept. Null ids form one conversation. Empty input yields an empty result.
    """
    turn = F.struct(
        "turn",
        or_empty("role").alias("role"),
        F.coalesce("parts", F.array()).alias("parts"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    fragments = F.flatten(
        F.transform(
            sorted_turns, lambda t: _render_turn_fragments(t, visitor, trained_role)
        )
    )
    fragments_with_spans = bind(
        running_totals(F.transform("fragments", lambda frag: F.length(frag["text"]))),
        lambda offset: F.transform(
            "fragments",
            lambda frag, i: frag.withField("span", span(offset[i], offset[i + 1])),
        ),
    )
    attachments = F.filter("placed", lambda frag: frag["attachment"].isNotNull())
    return (
        turns.select(
            "conv_id", get_segment_index("turn", segment_turns), "turn", "role", "parts"
        )
        .groupBy("conv_id", "segment")
        .agg(fragments.alias("fragments"))
        .select("conv_id", "segment", fragments_with_spans.alias("placed"))
        .select(
            "conv_id",
            "segment",
            F.array_join("placed.text", "").alias("text"),
            F.filter("placed", lambda frag: frag["trained"])["span"].alias(
                "loss_spans"
            ),
            F.transform(
                attachments,
                lambda frag: frag["attachment"].withField(
                    "offset", frag["span"]["start"]
                ),
            ).alias("attachments"),
            F.aggregate(
                attachments["attachment"]["tokens"],
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("attachment_tokens"),
        )
    )


def parse_turns(text: Column | str = "text") -> Column:
    """Parse formatted text into the unescaped ``role`` and ``content`` of each turn, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, CONTENT, 1)
        content = F.substring_index(turn, CONTENT, -1)
        return F.struct(
            unescape(F.substring_index(role, TURN, -1)).alias("role"),
            unescape(content).alias("content"),
        )

    return F.transform(F.array_remove(F.split(text, END), ""), parse_turn)


def extract_trained_text(
    text: Column | str = "text", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Extract the text covered by the loss mask, unescaped and concatenated without a separator."""
    return F.array_join(F.transform(substrings(text, loss_spans), unescape), "")
