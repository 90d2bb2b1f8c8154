"""Training texts from dialogues, seen from each participant's side.

Uses DataFrame functions only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwire.llm.text import let

#: Turns whose places are added up together, so that the work grows in proportion to a dialogue's length.
SLICE = 256


def _rendered(turns, speaker):
    """Each turn's opening, its content with the closing mark, and whether the speaker says it."""
    def turn(t):
        own, system = t["role"] == speaker, t["role"] == "system"
        head = F.when(own, "assistant").when(system, "system").otherwise(F.concat(F.lit("user name="), t["name"]))
        return F.struct(F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
                        F.concat(F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n")).alias("body"), own.alias("own"))

    return F.transform(turns, turn)


def _trained(said):
    """Start and end (in characters) of the speaker's own contents in the joined text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state, t):
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def joined(slices):
        begins = F.aggregate(slices, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x["at"])))
        return let(begins, lambda at: F.flatten(F.transform(slices, lambda x, i: F.transform(x["spans"], lambda s: F.struct(
            (s["start"] + F.get(at, i)).alias("start"), (s["end"] + F.get(at, i)).alias("end"))))))

    firsts = F.sequence(F.lit(1), F.size(said), F.lit(SLICE))
    return let(F.transform(firsts, lambda i: F.aggregate(F.slice(said, i, SLICE), start, add)), joined)


def perspectives(turns: DataFrame) -> DataFrame:
    """One text for each dialogue and participant: ``conv_id, speaker, n_turns, text, trained``.

    In a participant's text their own turns are the assistant's, the others
    speak as users under their names, and system turns stay.  ``trained``
    lists the character spans of the participant's contents, with the mark
    that ends them; only these are to be learned.

    Each text holds the whole dialogue, however long.  Turns of equal
    number are ordered by role and text, and repeated rows count once.  A turn
    without number comes first, one without role is said by ``unknown``, and a
    NULL text is empty.  Turns without ``conv_id`` are one dialogue.  Marks
    inside contents and names are broken up by a space, and so are lines
    inside names, so that neither can pose as a turn.
    Dialogues of system turns only give no text, nor does an empty table.
    """
    role = F.coalesce("role", F.lit("unknown"))
    name = F.regexp_replace(F.replace(role, F.lit("<|"), F.lit("< |")), r"[\r\n]+", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), name.alias("name"))
    dialogues = turns.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.col("turns")["role"], lambda r: r != "system")))
    sides = dialogues.select("conv_id", "turns", F.explode(speakers).alias("speaker"))
    text = let(_rendered(F.col("turns"), F.col("speaker")), lambda said: F.struct(
        F.array_join(F.transform(said, lambda t: F.concat(t["head"], t["body"])), "").alias("text"), _trained(said).alias("trained")))
    return sides.select("conv_id", "speaker", F.size("turns").alias("n_turns"), F.inline(F.array(text)))
