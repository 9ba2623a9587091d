"""Convert conversations into training examples, one per reply, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import text_or_empty
from lotline.operators.partitioning import get_shuffle_partitions

# Conversations with more examples than this are distributed across tasks in chunks of this size.
EXAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Within roles and texts, the n-th control string is escaped as `&n;` and `&` itself as `&0;`. This
    prevents text from injecting a fake turn and keeps the escaping lossless.

    Attributes:
        reserved: additional strings that the model's tokenizer would treat as control tokens.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )

    def __post_init__(self) -> None:
        for control in self.control_strings:
            if not control or control.isdigit() or "&" in control or ";" in control:
                raise ValueError(f"{control!r} cannot be told apart from an escape")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All control strings to escape, ordered by escape index."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Replace `&` and all control strings with escape sequences."""
        for index, control in enumerate(("&", *self.control_strings)):
            text = F.replace(text, F.lit(control), F.lit(f"&{index};"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for index, control in reversed(list(enumerate(("&", *self.control_strings)))):
            text = F.replace(text, F.lit(f"&{index};"), F.lit(control))
        return text

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into the unescaped `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = F.substring_index(turn, self.turn_end, 1)
            role, text = (
                F.substring_index(content, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, f"\\Q{self.turn_start}\\E")
        return F.transform(F.array_remove(turns, ""), parse_turn)


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_tail: bool = False,
) -> DataFrame:
    """Build one example per `trained_role` turn, with all earlier turns as context and loss on that reply only.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are dropped. The result has
    `conv_id`, the example's `n_turns`, `is_last` for a conversation's longest example, the `formatted`
    text, and the loss mask as the code point range [`loss_start`, `loss_end`). The mask covers the
    reply's text, excluding markers. With `keep_tail`, a conversation that does not end in a reply gets
    an extra example with all its turns and an empty mask, so that no turn is lost.

    A NULL role or text is treated as empty. Turns are ordered by `turn` (NULLs last), then role, then text.
    Duplicate rows are kept as separate turns. Rows with a NULL `conv_id` are dropped.

    The last example contains the entire conversation, so each conversation must fit in one row. Output
    size is quadratic in conversation length, so long conversations are distributed across many tasks.
    """
    conversations = _render_conversations(turns, template, trained_role)
    n_turns = F.size("turns")
    example_ends = F.transform(
        "turns",
        lambda turn, i: F.when(
            turn.is_reply | (i + 1 == n_turns) & F.lit(keep_tail), i + 1
        ),
    )
    with_ends = conversations.withColumn(
        "ends", F.array_compact(example_ends)
    ).withColumn("last_end", F.array_max("ends"))

    examples = _split_into_chunks(with_ends).withColumn("n_turns", F.explode("ends"))
    examples = examples.withColumns(
        {
            "formatted": F.array_join(
                F.slice("turns.rendered", 1, F.col("n_turns")), ""
            ),
            "reply": F.element_at("turns", F.col("n_turns")),
        }
    )
    loss_end = (F.length("formatted") - len(template.turn_end)).cast("long")
    return examples.select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == F.col("last_end")).alias("is_last"),
        "formatted",
        (
            loss_end
            - F.when(F.col("reply.is_reply"), F.col("reply.n_chars")).otherwise(0)
        ).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    return template.unescape(
        F.substring("formatted", start + 1, F.col("loss_end") - start)
    )


def conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from only the example text and masks, for auditing against the source.

    `n_turns` and `turns_sha256` describe the longest example, with a line feed after each role and text.
    `loss_chars` and `loss_sha256` describe all trainable text in order. `formatted_chars` is the total
    length of all `n_examples` examples.
    """
    parsed = template.parse(F.col("formatted"))
    turns = F.transform(
        parsed, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    example_stats = examples.withColumn(
        "turns", F.when(F.col("is_last"), turns)
    ).select(
        "conv_id",
        F.when(F.col("is_last"), F.size("turns")).cast("long").alias("n_read"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.struct("n_turns", trainable_text(template).alias("text")).alias("reply"),
        F.length("formatted").alias("n_chars"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply")).text, "")
    return example_stats.groupBy("conv_id").agg(
        F.max("n_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum(F.length("reply.text")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Collect and render each conversation's turns. Each turn is escaped once, however many examples include it."""

    def render_turn(turn: Column) -> Column:
        body = template.escape(turn.text)
        return F.struct(
            F.concat(template.header(turn.role), body, F.lit(template.turn_end)).alias(
                "rendered"
            ),
            F.length(body).alias("n_chars"),
            (turn.role == trained_role).alias("is_reply"),
        )

    turn = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.filter("conv_id IS NOT NULL").groupBy("conv_id")
    return conversations.agg(
        F.transform(F.sort_array(F.collect_list(turn)), render_turn).alias("turns")
    )


def _split_into_chunks(conversations: DataFrame) -> DataFrame:
    """Split long conversations into chunks of example `ends` with the turns they need. Short ones skip the shuffle."""
    is_long = F.size("ends") > EXAMPLES_PER_CHUNK
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_CHUNK))
    chunks = conversations.filter(is_long).withColumn("first", F.explode(chunk_starts))
    chunks = chunks.withColumn(
        "ends", F.slice("ends", F.col("first"), EXAMPLES_PER_CHUNK)
    )
    chunks = chunks.withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
    n_partitions = get_shuffle_partitions(conversations)
    return conversations.filter(~is_long).unionByName(
        chunks.repartition(n_partitions, "conv_id", "first").drop("first")
    )
