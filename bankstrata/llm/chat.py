"""Format conversations as training text, with spans for loss masking.

Each turn is rendered as a line `<turn role="...">...</turn>`. Markup characters in roles and texts
are escaped, so message content cannot open or close a turn and the output parses back losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.text import null_to_empty
from bankstrata.llm.arrays import running_sum, substrings
from bankstrata.llm.reply_trees import select_best_branches, turns_to_messages

OPEN_ROLE = '<turn role="'
OPEN_TEXT = '">'
CLOSE = "</turn>\n"
TURN_PATTERN = f"{OPEN_ROLE}([^<>]*){OPEN_TEXT}([^<>]*){CLOSE}"

# The ampersand must be escaped first and unescaped last.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

TRAINED_ROLES = ("assistant",)


def format_conversations(
    messages: DataFrame,
    num_branches: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Format the top `num_branches` paths of each conversation's reply tree, one text per path.

    See `select_best_branches` for the input schema and ranking. Returns `conv_id`, `branch`,
    `branch_score`, the `formatted` text and its `loss_spans`: zero-based, end-exclusive
    `(start, end)` code point offsets covering the text of each turn by `trained_roles`. Null roles
    and texts are treated as empty. Empty input yields no rows, and turns are never truncated.
    """
    return _format_paths(select_best_branches(messages, num_branches), trained_roles)


def format_transcripts(
    turns: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as in `format_conversations`.

    Each turn replies to the previous one, and null turns sort last. No rows are dropped: rows with
    the same turn, including duplicates, are ordered by role and text.
    """
    path_steps = select_best_branches(
        turns_to_messages(turns), content=["turn"]
    ).select(
        "conv_id", "turn", F.struct("branch", "branch_score", "position").alias("step")
    )
    turn_texts = turns.select("conv_id", "turn", "role", "text")
    # Attach path steps with a union and a window to reuse the shuffle by conversation. A join on
    # turn would shuffle all the text a second time.
    path_turns = (
        turn_texts.unionByName(path_steps, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("place", F.max("step").over(Window.partitionBy("conv_id", "turn")))
        .filter("step IS NULL")
    )
    return _format_paths(
        path_turns.select("conv_id", "place.*", "role", "text"), trained_roles
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `(role, text)` of each turn."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    return unescape(F.array_join(substrings(formatted, loss_spans), ""))


def escape(text: Column) -> Column:
    for char, entity in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for char, entity in reversed(ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _format_paths(path_turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    turn = F.struct(
        "position",
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(null_to_empty("text")).alias("text"),
        F.col("role").isin(list(trained_roles)).alias("trained"),
    )
    paths = path_turns.groupBy("conv_id", "branch", "branch_score").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    lines = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(OPEN_ROLE), t.role, F.lit(OPEN_TEXT), t.text, F.lit(CLOSE)
        ),
    )

    def build_loss_span(turn: Column, line_end: Column) -> Column:
        end = line_end - len(CLOSE)
        span = F.struct((end - F.length(turn.text)).alias("start"), end.alias("end"))
        return F.when(turn.trained, span)

    line_ends = running_sum(F.transform(lines, lambda line: F.length(line)))
    return paths.select(
        "conv_id",
        "branch",
        "branch_score",
        F.array_join(lines, "").alias("formatted"),
        F.array_compact(F.zip_with("turns", line_ends, build_loss_span)).alias(
            "loss_spans"
        ),
    )
