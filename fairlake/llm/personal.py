"""Personal data in documents: fixed patterns, and further spans picked by gradient-boosted trees.

E-mail addresses, IP addresses, card and phone numbers that follow the fixed patterns are always reported. On top,
generous generators propose spans that may overlap: number groups in any notation, addresses with a spelled-out or
spaced sign, and long keys. Boosted trees judge each proposal by its format and its surroundings. They learn from the
corpus: right are proposals that a word such as "call" or "password" announces, and spans of the fixed patterns written
in another notation; wrong are dates, prices, order numbers, failed checksums and keys that nothing announces. Proposals
that nothing tells apart teach nothing. For each kind a threshold is set on held-out examples, so that chosen spans are
right at a stated rate.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows, materialize

#: Kinds in the order in which they are reported; the first four have fixed patterns.
KINDS = ["email", "ip", "card", "phone", "secret"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Proposals: groups of digits in any notation, spelled-out or spaced addresses, and unbroken keys.
_NUMBERS = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")
_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[\w-]{1,64}){1,5}")
_KEYS = re.compile(r"(?<![\w/+-])(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_/+-]{16,}")
_ANNOUNCED = re.compile(r"(?:password|passwd|token|secret|key)\s*[=:]\s*[\"']?$", re.I)
#: Words before a span that tell its kind.
_CONTEXT = {kind: re.compile(rf"\b(?:{words})\b[^0-9\n]{{0,12}}$", re.I) for kind, words in {
    "email": "e-?mail|mail|contact|write to|correo|courriel", "ip": "ip|host|server", "card": "card|visa|mastercard|karte|carte|tarjeta",
    "phone": "tel|telephone|phone|call|mobile|cell|fax|contact|telefon|t[ée]l[ée]phone|tel[ée]fono"}.items()}
_ORDER = re.compile(r"(?:[$€£¥#]|\b(?:order|invoice|ref|reference|isbn|issn|item|ticket|version|USD|EUR|GBP)(?: (?:no|nr|number|id))?)[.:#\s]*$", re.I)
_PRICED = re.compile(r"\s?(?:[$€£¥%]|(?:USD|EUR|GBP)\b)")
_DATE = re.compile(r"\(?(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    """Around each ``@``, so that long texts without one cost nothing."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ips(text: str):
    """Four neighbouring groups of digits joined by single dots; the next search goes on after them."""
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts, at, k = run[0].split("."), run.start(), 0
        while k + 3 < len(parts):
            own = parts[k:k + 4]
            size = sum(map(len, own)) + 3
            if all(own):
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in own):
                    yield at, at + size
                at, k = at + size + 1, k + 4
            else:
                at, k = at + len(own[0]) + 1, k + 1


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of everything that follows the fixed patterns, in code points, by kind and start."""
    out = [("email", *s) for s in _emails(text)] + [("ip", *s) for s in _ips(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _possible(span: str, kind: str) -> bool:
    """Whether the characters can be what the kind says, in whatever notation."""
    if kind == "card":
        return 13 <= len(d := _digits(span)) <= 19 and _luhn(d)
    if kind == "ip":
        return all(int(p) <= 255 for p in re.findall("[0-9]+", span))
    if kind == "email":
        return bool(re.search(r"[^\W\d_]{2,}$", span))
    return kind == "secret" or not _DATE.match(span)


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span."""
    span, before = text[start:end], text[max(0, start - 24):start]
    digits, letters = len(_digits(span)), sum(c.isalpha() for c in span)
    groups = re.split(r"[^0-9A-Za-z]+", span)
    return [*(float(kind == k) for k in KINDS), float(len(span)), float(digits), letters / len(span), sum(c.isupper() for c in span) / len(span),
            float(len(groups)), float(max(map(len, groups))), len(set(span)) / len(span), float(span[0] in "+("), float("." in span), float("@" in span),
            float(" " in span), float("-" in span), float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(bool(_ANNOUNCED.search(before))),
            float(before[-1:].isalnum()), float(text[end:end + 1].isalnum()), float(_possible(span, kind)),
            float(kind in _CONTEXT and bool(_CONTEXT[kind].search(before))), float(_numbered(text, start, end))]


def _numbered(text: str, start: int, end: int) -> bool:
    """Whether the surroundings make a number a price or an order number."""
    return bool(_ORDER.search(text[max(0, start - 24):start]) or _PRICED.match(text, end))


def _right(text: str, kind: str, start: int, end: int) -> float | None:
    """1 if the surroundings confirm a proposal, 0 if it is clearly something else, None if neither."""
    before = text[max(0, start - 24):start]
    if kind == "secret":
        return float(bool(_ANNOUNCED.search(before)))
    if not _possible(text[start:end], kind) or kind != "email" and _numbered(text, start, end):
        return 0.0
    return 1.0 if _CONTEXT[kind].search(before) else None


def _rewritten(span: str, kind: str, pick: int) -> tuple[str | None, str]:
    """A span of a fixed pattern in another notation, if it has one, and something of similar form that is not of its kind."""
    choose = lambda *forms: forms[pick % len(forms)]
    d = _digits(span)
    if kind == "email":
        name, host = span.split("@")
        return choose(f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}(at){host}", f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name} @ {host}"), f"{pick % 90} @ {pick % 70}.50"
    if kind == "ip":
        return span.replace(".", ". "), f"{256 + pick % 700}{span[span.index('.'):]}"
    if kind == "card":
        fours = [d[i:i + 4] for i in range(0, len(d), 4)]
        wrong = [*fours[:-1], fours[-1][:-1] + str((int(d[-1]) + 1 + pick % 9) % 10)]
        return choose(".", "/").join(fours), choose(".", "/", " ", "-", "").join(wrong)
    groups = re.findall("[0-9]+", span)
    own = groups[1:] if len(groups[0]) <= 3 else []  # without the country's number
    day, month, year = f"{1 + pick % 28:02}", f"{1 + pick % 12:02}", str(1950 + pick % 90)
    other = choose(d, d[-8:], f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{month}-{day} {day}", d[-7:])
    if len(own) < 2 or len("".join(own)) < 7:
        return None, other
    return choose(f"({own[0]}) {'-'.join(own[1:])}", "-".join(own), " ".join(own), ".".join(own), f"{own[0]}/{' '.join(own[1:])}"), other


def proposals(text: str, fixed: list[tuple[str, int, int]]):
    """``kind, start, end, right, open, features``: right is 1 or 0 for examples and else None, open if the span touches
    no fixed span and so could be added. Each fixed span also gives examples in other notations."""
    found = [("secret", m.start(), m.end()) for m in _KEYS.finditer(text) if not m[0].isalpha()]
    for m in _NUMBERS.finditer(text):
        count = len(_digits(m[0]))
        found += [(kind, m.start(), m.end()) for kind, low, high in (("phone", 7, 15), ("card", 12, 19)) if low <= count <= high]
        if m[0].count(".") == 3:
            found.append(("ip", m.start(), m.end()))
    if "@" in text or "at)" in text or "at]" in text:
        found += [("email", m.start(), m.end()) for m in _SPELLED.finditer(text)]
    for kind, start, end in found:
        touched = {k for k, s, e in fixed if s < end and start < e}
        if kind == "secret" or not touched:
            yield kind, start, end, _right(text, kind, start, end), not touched, _features(text, kind, start, end)
        elif kind not in touched:
            yield kind, start, end, 0.0, False, _features(text, kind, start, end)
    for kind, start, end in fixed:
        pick = zlib.crc32(text[start:end].encode("utf-8", "replace"))
        # half of them without their surroundings, so that the notation itself must tell
        before = text[max(0, start - 24):start] if pick >> 31 else " "
        for right, span in zip((1.0, 0.0), _rewritten(text[start:end], kind, pick >> 4)):
            if span:
                lead = before if right else " "
                yield kind, start, end, right, False, _features(f"{lead}{span}{text[end:end + 8]}", kind, len(lead), len(lead) + len(span))


def _inspect(keys, texts):
    for key, text in zip(keys, texts):
        fixed = fixed_spans(text or "")
        yield key, fixed, list(proposals(text or "", fixed))


def _select(found: DataFrame, precision: float) -> DataFrame:
    """``row, kind, start, end, chance`` of the open proposals that the trees accept."""
    none = found.select("row", "kind", "start", "end", F.lit(0.0).alias("chance")).limit(0)
    sizes = {r["right"]: r["count"] for r in found.where("right IS NOT NULL").groupBy("right").count().collect()}
    if len(sizes) < 2 or min(sizes.values()) < 20:
        return none
    examples = found.where("right IS NOT NULL").select("row", "kind", "right", array_to_vector("features").alias("x"))
    apart = F.pmod(F.xxhash64("row", F.lit("held out")), F.lit(4)) == 0
    trees = GBTClassifier(featuresCol="x", labelCol="right", maxIter=12, maxDepth=4, seed=1).fit(examples.where(~apart))
    chance = vector_to_array("probability")[1]

    # for each kind, the lowest of twenty steps from which on held-out proposals are right often enough
    judged = trees.transform(examples.where(apart)).select("kind", "right", F.floor(chance * 20).alias("step"))
    held: dict[str, dict[int, Counter]] = {}
    for r in judged.groupBy("kind", "step", "right").agg(F.count("*").alias("n")).collect():
        held.setdefault(r["kind"], {}).setdefault(r["step"], Counter())[r["right"]] += r["n"]
    accept = F.lit(False)
    for kind, steps in held.items():
        sure = [s for s in steps if s >= 10 and (up := sum((c for t, c in steps.items() if t >= s), Counter())) and up[1.0] >= precision * up.total()]
        if sure:
            accept = accept | ((F.col("kind") == kind) & (F.col("chance") >= min(sure) / 20))
    open_ = found.where("open").select("row", "kind", "start", "end", array_to_vector("features").alias("x"))
    return trees.transform(open_).select("row", "kind", "start", "end", chance.alias("chance")).where(accept)


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): counts and places of personal data.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: counts and hash of the spans of fixed
    patterns, and all spans as ``kind:start:end``. The trees learn from the examples in three quarters of the rows and add
    spans that are right at the rate ``precision`` on all others; with too few examples they add none. Null and empty texts
    have no spans; repeated rows are repeated.
    """
    span = "struct<kind:string,start:int,end:int>"
    proposal = "struct<kind:string,start:int,end:int,right:double,open:boolean,features:array<double>>"
    as_structs = lambda keys, texts: ((key, [dict(zip(("kind", "start", "end"), s)) for s in fixed],
                                       [dict(zip(("kind", "start", "end", "right", "open", "features"), p)) for p in more])
                                      for key, fixed, more in _inspect(keys, texts))
    rows = materialize(map_rows(docs.select("doc_id", "text"), f"doc_id long, fixed array<{span}>, more array<{proposal}>", as_structs)
                       .withColumn("row", F.monotonically_increasing_id()))
    found = rows.select("row", F.explode("more").alias("p")).select("row", "p.*")
    best = _select(found, precision).groupBy("row", "start", "end").agg(F.max_by("kind", "chance").alias("kind"))
    added = best.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))

    def listed(spans):
        order = F.array(*map(F.lit, KINDS))
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.join(added, "row", "left").select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(F.concat("fixed", F.coalesce("added", F.array().cast(f"array<{span}>")))).alias("spans"))
