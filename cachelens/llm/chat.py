"""Chat formatting: recover who speaks in raw transcripts and write every turn in one form.

A message may hold several turns, each starting with a speaker marker such as
"User:" or "### Assistant", or none at all. A hidden Markov model whose states
are the roles sees the markers and the look of the lines; its start, move and
look tables are counted over all turns with a marker. Viterbi decoding then
gives every turn a role, also where markers are missing or wrong. A marker
whose speaker isn't the role found there was no marker, such as "Model: T4" in
a question: it stays in the text, which goes on with the turn before.

Messages are numbered within their conversation, and only their markers and
looks are put together, in stretches of ``STRETCH`` messages, so that a very
long conversation spreads over tasks: a stretch is summed up as the best score from each
role before it to each role at its end, and these small tables are chained.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachelens.llm.common import stored
from cachelens.llm.manifest import numbered

ROLES = ("system", "user", "assistant")
#: Names that speakers go by.
SPEAKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
}
#: Names that also start lines of ordinary text, where a plain "name:" says little.
COMMON = frozenset("system instructions question q bot model agent answer a".split())
STRETCH = 256
#: Messages over which roles are chained. Nobody talks that long: beyond it, an id stands for many transcripts.
LONGEST = 65_536
#: Turns counted before any is seen: a user starts, and user and assistant take turns.
START_PRIOR = (1.0, 3.0, 0.5)
MOVE_PRIOR = ((0.1, 3.0, 0.5), (0.1, 0.5, 5.0), (0.1, 5.0, 0.5))
#: Probability that a marker names the right speaker.
MARKER_TRUST = 0.98
COMMON_TRUST = 0.6
#: Probability that what follows such a name is still by the speaker whom the message's role column names.
ROLE_TRUST = 0.999

_ROLE_OF = {name: ROLES.index(role) for role, names in SPEAKERS.items() for name in names}
_NAMES = "|".join(sorted(_ROLE_OF, key=len, reverse=True))
_MARKER = re.compile(
    rf"^[ \t]*(?:<\|({_NAMES})\|>|\[({_NAMES})\]:?|#{{2,}}[ \t]*({_NAMES})[ \t]*(?::|$)|\**({_NAMES})\**[ \t]*:\**)[ \t]*",
    re.IGNORECASE | re.MULTILINE)


def speaker(name: str | None) -> int:
    """Number of the role that a name stands for, -1 if unknown."""
    return _ROLE_OF.get((name or "").strip().lower(), -1)


def look(text: str) -> int:
    """Line features as one number: length in words by doubling, several lines, a question mark at the end."""
    return min(len(text.split()).bit_length(), 10) * 4 + ("\n" in text) * 2 + text.endswith("?")


class Piece(NamedTuple):
    """What may be a turn: the speaker its marker names and how far to trust it, the message's role if that is in doubt, and its text."""
    mark: int
    trust: float
    said: int
    look: int
    marker: str
    text: str


def pieces_of(text: str | None, role: str | None = None) -> list[Piece]:
    """A message cut before each possible marker; together, markers and texts are the message."""
    text, said = text or "", speaker(role)
    found, cuts = [], [*_MARKER.finditer(text)]
    first = text[:cuts[0].start()] if cuts else text
    if first.strip() or not cuts:
        found.append(Piece(said, MARKER_TRUST, -1, look(first.strip()), "", first))
    for m, after in zip(cuts, [*cuts[1:], None]):
        name, body = next(filter(None, m.groups())), text[m.end():after.start() if after else len(text)]
        trust = COMMON_TRUST if m.group(4) and name.lower() in COMMON else MARKER_TRUST
        found.append(Piece(speaker(name), trust, said if trust == COMMON_TRUST else -1, look(body.strip()), m.group(), body))
    return found


def turns(pieces: list, roles: list[int]) -> list[dict]:
    """The turns of a message: pieces whose marker is none go on with the turn before.

    A doubtful marker counts only where the speaker changes.
    """
    found: list[dict] = []
    for p, role in zip(pieces, roles):
        changed = p["trust"] >= MARKER_TRUST or not found or found[-1]["role"] != role
        real = not p["marker"] or p["mark"] == role and changed
        if found and not real:
            found[-1]["content"] += p["marker"] + p["text"]
        else:
            found.append({"part": len(found), "role": role, "marked": p["mark"] if real else p["said"],
                          "marker": p["marker"].strip() if real else "", "content": p["text"] if real else p["marker"] + p["text"]})
    return [t | {"content": t["content"].strip()} for t in found]


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first role, of each move from role to role, and of each look given the role."""

    start: np.ndarray
    moves: np.ndarray
    looks: np.ndarray

    def seen(self, marks: list[int], looks: list[int], trusts: list[float] | float = MARKER_TRUST, said: list[int] | int = -1) -> np.ndarray:
        """Log probability of each piece's marker, look and message role under each role."""
        def named(roles: np.ndarray, trust: np.ndarray) -> np.ndarray:
            fits = np.where(roles[:, None] == np.arange(len(ROLES)), np.log(trust)[:, None], np.log((1 - trust) / 2)[:, None])
            return np.where(roles[:, None] < 0, 0.0, fits)

        marks = np.asarray(marks)
        return self.looks[:, looks].T + named(marks, np.broadcast_to(trusts, marks.shape)) + named(
            np.broadcast_to(said, marks.shape), np.full(marks.shape, ROLE_TRUST))

    def across(self, seen: np.ndarray) -> np.ndarray:
        """Best score to each role of the last turn, from each role before the first one and, in the last row, from the start."""
        best = np.vstack([self.moves, self.start]) + seen[0]
        for row in seen[1:]:
            best = (best[:, :, None] + self.moves).max(axis=1) + row
        return best

    def decode(self, seen: np.ndarray, before: int = -1, last: int = -1) -> list[int]:
        """The likeliest roles, by Viterbi; ``before`` and ``last`` fix the roles at the ends."""
        best, back = (self.start if before < 0 else self.moves[before]) + seen[0], []
        for row in seen[1:]:
            steps = best[:, None] + self.moves
            back.append(steps.argmax(axis=0))
            best = steps.max(axis=0) + row
        path = [int(best.argmax()) if last < 0 else last]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]


PIECES = "array<struct<mark:int,trust:double,said:int,look:int,marker:string,text:string>>"


def parsed(messages: DataFrame, text: str, role: str, conversation: str, turn: str) -> DataFrame:
    """(row, conversation, turn, pieces) of every message."""
    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series, roles: pd.Series) -> pd.Series:
        return pd.Series([[p._asdict() for p in pieces_of(x, r)] for x, r in zip(texts, roles)])

    return stored(messages.select(
        F.monotonically_increasing_id().alias("row"), F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        pieces(F.col(text).cast("string"), F.col(role).cast("string")).alias("pieces")), "chat_pieces")


def stretches(read: DataFrame) -> DataFrame:
    """(conversation, stretch, rows, turns): what is seen of the pieces of each stretch in order, and the messages they are from."""
    placed = F.col("conversation").isNotNull() & F.col("turn").isNotNull()
    seen = read.select(
        F.when(placed, F.concat(F.lit("c"), F.col("conversation").cast("string"))).otherwise(F.concat(F.lit("r"), "row")).alias("tree"), "turn",
        F.col("row").alias("message"), F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in ("mark", "trust", "said", "look")])).alias("seen"))
    return numbered(seen, F.col("turn"), F.col("message")).groupBy(
        F.concat_ws(":", "tree", F.floor(F.col("place") / LONGEST)).alias("conversation"), F.floor(F.col("place") % LONGEST / STRETCH).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("place", "message", "seen"))).alias("m")).select(
        "conversation", "stretch", F.transform("m", lambda m: F.struct(m["message"].alias("row"), F.size(m["seen"]).alias("size"))).alias("rows"),
        F.flatten("m.seen").alias("turns"))


def fit(found: DataFrame) -> RoleModel:
    """Count starts, moves and looks over all marked turns; the sums are a few hundred numbers at most."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n: Counter = Counter()
        for batch in batches:
            for stretch, marks, looks in zip(batch["stretch"], batch["marks"], batch["looks"]):
                if stretch == 0:
                    n["start", marks[0], 0] += 1
                n.update(("move", a, b) for a, b in zip(marks, marks[1:]))
                n.update(("look", a, b) for a, b in zip(marks, looks))
        yield pd.DataFrame([(*k, v) for k, v in n.items()], columns=["kind", "a", "b", "n"])

    # doubtful markers teach nothing
    sure = F.transform("turns", lambda t: F.when((t["trust"] >= MARKER_TRUST) & ((t["said"] < 0) | (t["said"] == t["mark"])), t["mark"]).otherwise(-1))
    seen = found.select("stretch", sure.alias("marks"), F.col("turns.look").alias("looks"))
    sums = seen.mapInPandas(counts, "kind string, a int, b int, n bigint").where("a >= 0 and b >= 0").groupBy("kind", "a", "b").agg(
        F.sum("n").alias("n")).collect()
    start, moves, looks = np.array(START_PRIOR), np.array(MOVE_PRIOR), np.ones((len(ROLES), 44))
    for kind, a, b, n in sums:
        if kind == "start":
            start[a] += n
        else:
            (moves if kind == "move" else looks)[a, b] += n
    return RoleModel(np.log(start / start.sum()), *[np.log(x / x.sum(axis=1, keepdims=True)) for x in (moves, looks)])


SEEN = ("turns.mark", "turns.look", "turns.trust", "turns.said")


def _ends(found: DataFrame, model: RoleModel) -> DataFrame:
    """(conversation, stretch, before, last): the roles at the ends of each stretch of long conversations."""
    @F.pandas_udf("array<double>")
    def across(*seen: pd.Series) -> pd.Series:
        return pd.Series([model.across(model.seen(*x)).ravel() for x in zip(*seen)])

    @F.pandas_udf("array<struct<stretch:bigint,before:int,last:int>>")
    def chained(numbers: pd.Series, tables: pd.Series) -> pd.Series:
        rows = []
        for stretch, table in zip(numbers, tables):
            steps = [np.asarray(t).reshape(-1, len(ROLES)) for t in table]
            best, back = steps[0][-1], []
            for step in steps[1:]:
                scores = best[:, None] + step[:-1]
                back.append(scores.argmax(axis=0))
                best = scores.max(axis=0)
            last = [int(best.argmax())]
            for came in reversed(back):
                last.append(int(came[last[-1]]))
            last.reverse()
            rows.append([{"stretch": s, "before": b, "last": e} for s, b, e in zip(stretch, [-1, *last], last)])
        return pd.Series(rows)

    long = found.where("stretch != 0").select("conversation").distinct()
    tables = found.join(long, "conversation", "left_semi").select("conversation", "stretch", across(*SEEN).alias("table"))
    return tables.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("stretch", "table"))).alias("t")).select(
        "conversation", F.inline(chained("t.stretch", "t.table")))


def formatted(messages: DataFrame, text: str = "text", role: str = "role", conversation: str = "conv_id",
              turn: str = "turn") -> DataFrame:
    """One row per turn: conversation, turn, part, role, marked, marker, content, rendered.

    ``part`` counts the turns inside one message, ``marked`` is the role that a
    marker or the role column names, if any, and ``marker`` the marker's text.
    The markers and contents of a message are its whole text but for white
    space around them. Rendered turns of a conversation
    in the order of (turn, part) are its training text. A message without a
    conversation or a place in it is a transcript of its own. Messages with the
    same place follow each other, repeated rows too, and each is returned. A null text is an
    empty turn. Other columns are not read.
    """
    read = parsed(messages, text, role, conversation, turn)
    found = stored(stretches(read), "chat_stretches")
    model = fit(found)

    @F.pandas_udf("array<struct<row:bigint,roles:array<int>>>")
    def decoded(rows: pd.Series, marks: pd.Series, looks: pd.Series, trusts: pd.Series, said: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for messages, *seen, b, e in zip(rows, marks, looks, trusts, said, before, last):
            path, at, parts = model.decode(model.seen(*seen), int(b), int(e)), 0, []
            for m in messages:
                parts.append({"row": m["row"], "roles": path[at:at + m["size"]]})
                at += m["size"]
            out.append(parts)
        return pd.Series(out)

    @F.pandas_udf("array<struct<part:int,role:int,marked:int,marker:string,content:string>>")
    def put_together(pieces: pd.Series, roles: pd.Series) -> pd.Series:
        return pd.Series([turns(p, [int(x) for x in r]) for p, r in zip(pieces, roles)])

    ends = _ends(found, model)
    roles = found.join(ends, ["conversation", "stretch"], "left").select(F.inline(decoded(
        "rows", *SEEN, F.coalesce("before", F.lit(-1)), F.coalesce("last", F.lit(-1)))))
    named = F.array(*map(F.lit, ROLES))
    return read.join(roles, "row").select("conversation", "turn", F.inline(put_together("pieces", "roles"))).select(
        "conversation", "turn", "part", F.get(named, "role").alias("role"), F.when(F.col("marked") >= 0, F.get(named, "marked")).alias("marked"),
        "marker", "content").withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n<|end|>\n")))
