"""Chat transcripts from event logs, with the spans that a model learns from.

A log holds what happened in a conversation: text arrives in pieces, a message is
edited, an answer is generated anew.  The final messages are folded from it and
set in a template.  Every turn reads ``<s>[ROLE]role[/ROLE]text</s>``, a user's text
stands in ``[INST] [/INST]`` besides.  Control strings inside texts get a backslash
after their bracket, one more than they had, so they can't be taken for marks and
come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(s>|INST\]|ROLE\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]/?)(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]/?)\\(\\*)" + _CONTROL, r"$1$2$3")


def final_messages(events: DataFrame, by: str = "conv_id") -> DataFrame:
    """One row per message that a log leaves: ``by``, ``turn``, ``role``, ``text``.

    Events have ``seq``, ``turn``, ``role``, ``kind`` and ``text``.  Kind ``delta`` adds
    text to a message; ``edit`` and ``regenerate`` replace what it had, and further
    deltas follow on.  Any other kind counts as ``delta``; null text adds nothing.  The
    last role given holds.  Equal events are deliveries of one event and count once.
    """
    log = events.select(F.col(by).alias("conv"), "turn", "seq", "role", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("seq", F.lit(-1))
    resets = F.when(F.col("kind").isin("edit", "regenerate"), place)
    folded = log.groupBy("conv", "turn").agg(
        F.max(resets).alias("since"),
        F.max_by("role", F.when(F.col("role").isNotNull(), place)).alias("role"),
        F.array_sort(F.collect_set(F.struct(place.alias("seq"), "kind", "text"))).alias("events"),
    )
    text = F.expr("array_join(transform(filter(events, e -> since is null or e.seq >= since), e -> e.text), '')")
    return folded.select(F.col("conv").alias(by), "turn", "role", text.alias("text"))


def rendered(messages: DataFrame, by: str = "conv_id", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``by``, ``formatted`` and ``loss_spans``.

    Messages follow their ``turn``, equal turns their role and text.  ``loss_spans``
    has a (start, length) in characters for each text of the roles in ``learn``.  A
    null role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    inst = role == "user"
    head = F.concat(F.lit("<s>[ROLE]"), escaped(role), F.lit("[/ROLE]"), F.when(inst, "[INST] ").otherwise(""))
    tail = F.concat(F.when(inst, " [/INST]").otherwise(""), F.lit("</s>"))
    turn = F.struct("turn", role.alias("role"), head.alias("head"), text.alias("text"), tail.alias("tail"))
    gathered = messages.groupBy(F.col(by).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    roles = ", ".join("'" + r.replace("'", "''") + "'" for r in learn)
    spans = F.expr(f"""aggregate(turns, struct(0 as at, cast(array() as array<struct<start:int,length:int>>) as spans), (a, t) -> struct(
        a.at + length(t.head) + length(t.text) + length(t.tail) as at,
        if(t.role in ({roles}), concat(a.spans, array(struct(a.at + length(t.head) as start, length(t.text) as length))), a.spans) as spans)).spans""")
    whole = F.expr("array_join(transform(turns, t -> concat(t.head, t.text, t.tail)), '')")
    return gathered.select(F.col("conv").alias(by), whole.alias("formatted"), spans.alias("loss_spans"))


def read_back(transcripts: DataFrame) -> DataFrame:
    """Adds what a formatted transcript says: ``turns``, an array of (role, text), and ``loss_text``."""
    marks = F.expr(r"filter(split(formatted, '<s>\\[ROLE\\]'), x -> x <> '')")
    turns = F.transform(
        marks,
        lambda x: F.struct(
            unescaped(F.substring_index(x, "[/ROLE]", 1)).alias("role"),
            unescaped(F.regexp_extract(x, r"(?s)^.*?\[/ROLE\](?:\[INST\] )?(.*?)(?: \[/INST\])?</s>$", 1)).alias("text"),
        ),
    )
    learnt = F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"])))
    return transcripts.withColumns({"turns": turns, "loss_text": F.array_join(learnt, "")})
