"""Chat formatting by prefix-target expansion: one training example per assistant turn. Uses no UDFs.

A turn is formatted as `<turn>role<text>content</turn>` followed by a newline. Markers inside a role or text are
escaped with a backslash after the `<`, as is anything that already looks like an escaped marker. This prevents
turn injection, keeps escaping exactly reversible and leaves all other text unchanged.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from duebook.functions.text import literal
from duebook.llm.columns import let, named_struct
from duebook.operators.frames import with_columns, project, summarise

# Output size is quadratic in conversation length, so examples are distributed across tasks in batches of this size.
EXAMPLES_PER_BATCH = 32
# Half the maximum row size, leaving headroom for escaping.
MAX_CONVERSATION_BYTES = 2**30


class ConversationTooLargeError(ValueError):
    """Raised when a conversation's longest example would not fit in a row."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by three distinct markers, each of the form `<...>`."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < len(markers) or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                f"Markers must differ and have the form <...>, without <, > or \\ inside: {markers}"
            )

    def escape(self, text: str) -> str:
        """Escape all markers in the text."""
        return f"regexp_replace({text}, {literal('<' + self._marker_ahead)}, {literal(r'<\\')})"

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        return f"regexp_replace({text}, {literal(r'<\\' + self._marker_ahead)}, '<')"

    def header(self, role: str) -> str:
        """Build the prefix that precedes a turn's text."""
        return f"concat({literal(self.turn_start)}, {self.escape(role)}, {literal(self.text_start)})"

    @property
    def footer(self) -> str:
        """The suffix that follows a turn's text, as a SQL literal."""
        return literal(self.turn_end + "\n")

    def parse(self, formatted: str) -> str:
        """Parse a formatted example into an array of (`role`, `text`) structs."""
        role = f"split_part(part, {literal(self.text_start)}, 1)"
        text = f"split_part(split_part(part, {literal(self.text_start)}, 2), {literal(self.turn_end)}, 1)"
        parts = f"filter(split({formatted}, {literal(re.escape(self.turn_start))}), (part, i) -> i > 0)"
        return f"transform({parts}, part -> {named_struct(role=self.unescape(role), text=self.unescape(text))})"

    @property
    def _marker_ahead(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in astuple(self))}))"


def build_chat_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    max_bytes: int = MAX_CONVERSATION_BYTES,
) -> DataFrame:
    """Build one example per reply from (`conv_id`, `turn`, `role`, `text`) rows, with all earlier turns as context.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and the reply's span as zero-based code point
    offsets from `loss_start` to `loss_end` (exclusive). `is_last` marks a conversation's longest example.
    With `keep_unanswered`, a conversation that doesn't end in a reply gets an extra example containing all its
    turns and an empty loss span, so that no turn is lost.

    Turns are ordered by `turn` (nulls last), then by role and text. Null roles and texts are treated as empty,
    duplicate rows count as separate turns, and rows with a null `conv_id` form one conversation. Other columns
    are ignored. Empty input produces empty output.

    Each example is a single row, so a conversation must be collected in one task. Sizes are validated first,
    and `ConversationTooLargeError` is raised if any conversation exceeds `max_bytes`, including markers.
    """
    _validate_conversation_sizes(turns_df, template, max_bytes)
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    sorted_turns_df = summarise(
        project(
            turns_df,
            "conv_id",
            said=named_struct(
                unnumbered="turn IS NULL", turn="turn", role=role, text=text
            ),
        ),
        ["conv_id"],
        said="sort_array(collect_list(said))",
    )
    formatted_turn = named_struct(
        header=template.header("s.role"),
        body=template.escape("s.text"),
        is_reply=f"s.role = {literal(target_role)}",
    )
    is_example_end = f"said[n - 1].role = {literal(target_role)} OR ({keep_unanswered} AND n = size(said))"
    conversations_df = project(
        sorted_turns_df,
        "conv_id",
        written=f"transform(said, s -> {formatted_turn})",
        ends=f"filter(sequence(1, size(said)), n -> {is_example_end})",
        is_long=f"size(said) > {EXAMPLES_PER_BATCH}",
    )
    batches_df = project(
        with_columns(
            conversations_df,
            lot=f"explode(sequence(0, int((size(ends) - 1) DIV {EXAMPLES_PER_BATCH})))",
        ),
        "conv_id",
        "lot",
        "is_long",
        "written",
        ends=f"slice(ends, lot * {EXAMPLES_PER_BATCH} + 1, {EXAMPLES_PER_BATCH})",
        last_end="array_max(ends)",
    )
    balanced_df = batches_df.filter("NOT is_long").unionByName(
        batches_df.filter("is_long").repartition("conv_id", "lot")
    )

    context_turns = f"transform(slice(written, 1, n_turns - 1), w -> concat(w.header, w.body, {template.footer}))"
    example = let(
        named_struct(
            text=f"concat(context, own.body, {template.footer})",
            loss_start="length(context)",
            loss_end="length(context) + IF(own.is_reply, length(own.body), 0)",
        ),
        own="written[n_turns - 1]",
        context=f"concat(array_join({context_turns}, ''), own.header)",
    )
    examples_df = with_columns(
        with_columns(balanced_df, n_turns="explode(ends)"), example=example
    )
    return project(
        examples_df, "conv_id", "n_turns", "example.*", is_last="n_turns = last_end"
    )


def _validate_conversation_sizes(
    turns_df: DataFrame, template: ChatTemplate, max_bytes: int
) -> None:
    marker_bytes = len("".join([*astuple(template), "\n"]).encode())
    size_expr = f"sum({marker_bytes}L + coalesce(octet_length(role), 0) + coalesce(octet_length(text), 0))"
    if (
        oversized := summarise(turns_df, ["conv_id"], size=size_expr)
        .filter(f"size > {max_bytes}")
        .first()
    ):
        raise ConversationTooLargeError(
            f"Conversation {oversized.conv_id} has {oversized.size} bytes, and may have {max_bytes}"
        )


def compute_example_digests(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the training examples, for validation against the source data.

    `turns_sha256` covers the role and text of each turn in the longest example, each followed by a newline.
    `loss_sha256` and `loss_chars` cover the loss spans of all examples, unescaped and in order.
    """
    transcript = (
        r"array_join(transform(parsed, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    digest = let(
        named_struct(n_turns="bigint(size(parsed))", sha256=f"sha2({transcript}, 256)"),
        parsed=template.parse("text"),
    )
    parsed_df = project(
        examples_df,
        "conv_id",
        "n_turns",
        whole=f"IF(is_last, {digest}, NULL)",
        trained=template.unescape(
            "substring(text, loss_start + 1, loss_end - loss_start)"
        ),
        chars="length(text)",
    )
    conversations_df = summarise(
        parsed_df,
        ["conv_id"],
        whole="max(whole)",
        trained="array_join(sort_array(collect_list(struct(n_turns, trained))).trained, '')",
        formatted_chars="sum(chars)",
        n_examples="count(*)",
    )
    return project(
        conversations_df,
        "conv_id",
        n_turns="whole.n_turns",
        turns_sha256="whole.sha256",
        loss_chars="bigint(length(trained))",
        loss_sha256="sha2(trained, 256)",
        formatted_chars="formatted_chars",
        n_examples="n_examples",
    )
