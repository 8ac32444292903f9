"""Format conversations into training windows of a bounded number of tokens.

Running sums of turn lengths cut a conversation into spans of whole turns.
Every later window repeats the system turn and the last few turns before it,
so that each answer keeps its context.  The loss mask covers each assistant
turn once: repeated ones are masked.

Markers tell where a turn starts, who speaks and where it ends.  Text that
looks like a marker gets a backslash after its first character, and text that
already has backslashes there gets one more, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.llm.expressions import bind, running_sums

#: Opening and closing marker of a turn, by role.  Other roles stand in the last pair before a user turn's markers.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER = ("[ROLE]", "[/ROLE]")

_LOOKS_LIKE = r"(<|\[)(\\*)(<SYS>>|</SYS>>|/?INST\]|/?s>|/?ROLE\])"
_ESCAPED = r"(<|\[)\\(\\*)(<SYS>>|</SYS>>|/?INST\]|/?s>|/?ROLE\])"
_TURN = r"(?s)(?:\[ROLE\](.*?)\[/ROLE\])?(<<SYS>>|\[INST\]|<s>)(.*?)(?:<</SYS>>|\[/INST\]|</s>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _LOOKS_LIKE, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_windows(chats: DataFrame, budget: int = 2048, history: int = 2, chars_per_token: int = 4) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``formatted``, ``loss`` and ``n_repeated``.

    ``chats`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A window's own
    turns take at most ``budget`` tokens, unless a single turn is longer; a
    token is taken as ``chars_per_token`` characters.  ``n_repeated`` turns at
    its start come from earlier windows: the system turn and the ``history``
    turns before its own, which come on top of the budget.  ``loss`` lists
    (start, length) of assistant texts in code points of ``formatted``.

    Null texts and roles count as empty.  Turns with equal numbers follow each
    other by role, then text, and repeated rows stay repeated turns.  Rows
    without a conversation id form one conversation.  Other columns are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    opening, closing = F.concat(F.lit(OTHER[0]), escaped(F.col("role")), F.lit(OTHER[1] + MARKERS["user"][0])), F.lit(MARKERS["user"][1])
    for name, (start, end) in MARKERS.items():
        opening = F.when(F.col("role") == name, F.lit(start)).otherwise(opening)
        closing = F.when(F.col("role") == name, F.lit(end)).otherwise(closing)
    turns = (
        chats.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("tokens", F.ceil(F.char_length("text") / chars_per_token) + 2)
        .withColumn("number", F.row_number().over(order))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    )
    # Spans of half a budget by where a turn starts hold at most a budget, as longer turns stand alone.
    half = budget // 2
    turns = turns.withColumn("span", F.floor(F.coalesce("before", F.lit(0)) / half)).withColumn("long", F.col("tokens") > half)
    cut = (F.col("span") != F.lag("span").over(order)) | F.col("long") | F.lag("long").over(order)
    turns = turns.withColumn("window", F.sum(F.when(cut & (F.col("number") > 1), 1).otherwise(0)).over(order).cast("long"))
    # A turn is repeated in the windows that start with one of the next turns.
    by_number = Window.partitionBy("conv_id").orderBy("number")
    opened = F.when(F.col("window") != F.lag("window").over(by_number), F.col("window"))
    turns = turns.withColumn("opened", opened)
    following = F.array_compact(F.array(*[F.lead("opened", i).over(by_number) for i in range(1, history + 1)]).cast("array<bigint>"))
    turns = turns.withColumns(
        {
            "following": following,
            "last": F.max("window").over(Window.partitionBy("conv_id")),
            "first_system": (F.col("role") == "system")
            & (F.count(F.when(F.col("role") == "system", 1)).over(order) == 1),
        }
    ).drop("span", "long", "before", "tokens", "opened")
    everywhere = F.when(F.col("first_system") & (F.col("window") < F.col("last")), F.sequence(F.col("window") + 1, F.col("last")))
    placed = turns.withColumn("place", F.explode(F.concat(F.array("window"), F.coalesce(everywhere, "following"))))
    piece = F.struct(
        "number",
        (F.col("place") != F.col("window")).alias("repeated"),
        (F.col("role") == "assistant").alias("answer"),
        opening.alias("opening"),
        escaped(F.col("text")).alias("text"),
        closing.alias("closing"),
    )
    windows = placed.groupBy("conv_id", F.col("place").alias("window")).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))

    def loss(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.char_length(F.concat(p["opening"], p["text"], p["closing"])))
        spans = bind(
            F.arrays_zip(running_sums(lengths).alias("start"), pieces.alias("piece")),
            lambda z: F.transform(
                F.filter(z, lambda x: x["piece"]["answer"] & ~x["piece"]["repeated"]),
                lambda x: F.struct(
                    (x["start"] + F.char_length(x["piece"]["opening"])).alias("start"),
                    F.char_length(x["piece"]["text"]).alias("length"),
                ),
            ),
        )
        return spans

    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], p["closing"])), "").alias("formatted"),
        bind(F.col("pieces"), loss).alias("loss"),
        F.size(F.filter("pieces", lambda p: p["repeated"])).alias("n_repeated"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as (role, text)."""
    roles = F.create_map(*[F.lit(x) for role, (start, _) in MARKERS.items() for x in (start, role)])

    def group(n: int) -> Column:
        return F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(n))

    return F.transform(
        F.arrays_zip(group(0).alias("all"), group(1).alias("other"), group(2).alias("opening"), group(3).alias("text")),
        lambda t: F.struct(
            F.when(t["all"].startswith(OTHER[0]), unescaped(t["other"])).otherwise(roles[t["opening"]]).alias("role"),
            unescaped(t["text"]).alias("text"),
        ),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back, one row per conversation: turns and loss text as digests, with their sizes."""
    own = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.greatest(F.char_length("formatted"), F.lit(1)))
    learned = F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    part = F.struct(
        "window",
        F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.char_length("formatted").cast("long").alias("chars"),
    )
    whole = windows.withColumn("own", own).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("w"))
    learned_text = F.array_join(F.col("w.learned"), "")
    turns = F.flatten(F.col("w.turns"))
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(learned_text).cast("long").alias("loss_chars"),
        F.sha2(learned_text, 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"),
    )
