"""Chat conversations as training text, with the parts to learn marked.

A template names the roles, the order in which they may speak, the marks around a
turn and the roles whose texts count towards the loss.  A conversation becomes a
list of text segments, each with its loss flag.  The characters that marks begin with are
escaped inside texts, so that no mark can begin there and the turns can be read back from the joined text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around each turn, roles to learn from, and the states of a well-formed conversation."""

    opening: tuple[str, str] = ('<turn role="', '">')
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "briefed",
            ("start", "user"): "asked",
            ("briefed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    complete: tuple[str, ...] = ("answered",)


#: How a text writes the usual control characters; others are written by their number, as in "&x23;".
NAMES = {"&": "&amp;", "<": "&lt;", '"': "&quot;"}


def escapes(template: Template) -> list[tuple[str, str]]:
    """(character, how a text writes it) of every character that a mark of the template begins with; "&" comes first."""
    first = dict.fromkeys(mark[:1] for mark in (*template.opening, template.closing))
    unusable = [c for c in first if c in "" or c in "&;" or c.isdigit() or "a" <= c <= "z"]
    if unusable:
        raise ValueError(f"marks may not be empty or begin with what escapes are made of: {template.opening}, {template.closing!r}")
    return [(c, NAMES.get(c, f"&x{ord(c):x};")) for c in ("&", *first)]


def escape(text: Column, template: Template = Template()) -> Column:
    for plain, written in escapes(template):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column, template: Template = Template()) -> Column:
    for plain, written in reversed(escapes(template)):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _end_state(turns: Column, template: Template) -> Column:
    """The state after all turns; "misplaced" from the first turn that may not follow the one before."""
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state} {role}", after)])
    move = lambda state, turn: F.coalesce(F.try_element_at(steps, F.concat_ws(" ", state, turn["role"])), F.lit("misplaced"))
    return F.aggregate(turns, F.lit(template.start), move)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its training segments.

    Returns conv_id, state (where the turn order ends: "misplaced" for an order that
    the template does not allow), well_formed (the order is allowed and complete) and
    segments, an array of (text, loss).  A null role or text counts as empty; repeated
    turns are all kept, ordered by role and text; rows without conv_id form one
    conversation.  Other columns are not read.  A conversation is one record of the
    result, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    before, after = map(F.lit, template.opening)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(before, escape(t["role"], template), after), F.lit(False)),
                segment(escape(t["text"], template), t["role"].isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    state = _end_state(F.col("turns"), template)
    return grouped.select("conv_id", state.alias("state"), segments.alias("segments")).select(
        "conv_id", "state", F.col("state").isin(*template.complete).alias("well_formed"), "segments"
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: Template = Template()) -> Column:
    """What the loss mask covers, as it stood in the conversation."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""), template)


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns of a formatted conversation."""
    quoted = lambda mark: "".join(rf"\x{{{ord(c):x}}}" for c in mark)
    inside = f"([^{quoted(c for c, _ in escapes(template)[1:])}]*)"
    turn = f"{quoted(template.opening[0])}{inside}{quoted(template.opening[1])}{inside}{quoted(template.closing)}"
    part = lambda n: F.regexp_extract_all(formatted, F.lit(turn), F.lit(n))
    return F.zip_with(
        part(1), part(2), lambda role, text: F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))
    )


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Checksums of every formatted conversation, read back from its text and its loss mask.

    Returns conv_id, n_turns, turns_sha256 (each turn's role and text with a line break
    after either), loss_chars and loss_sha256 (the text to learn from),
    formatted_chars and well_formed.  Lengths are in characters.
    """
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(turns, template)
        .select("conv_id", "well_formed", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments"), template).alias("learned"))
        .withColumn("turns", read_turns(F.col("formatted"), template))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "well_formed",
        )
    )
