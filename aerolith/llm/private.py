"""Personal data and secrets replaced by surrogates of the same kind.

Every detected entity gets a replacement that looks like it: digits stay
digits, letters keep their case and script, card numbers and IBANs keep valid
check digits, addresses of the internet protocol stay valid, and a name is
replaced by one of the same gender and script. Replacements are computed from
a secret key, so an entity has the same surrogate in every document, and
nobody without the key can reverse it.

Structured entities go through a keyed permutation of all strings of their
format: two different entities never share a surrogate. Names come from
lists, and are made up when a list runs out. Inside a document every name word
has one surrogate of its own, also where it stands without a title.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import blake2b
from itertools import count
from secrets import token_hex
from typing import NamedTuple
from unicodedata import category

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import read_table

# Session setting that holds the key for surrogates.
KEY_SETTING = "spark.aerolith.surrogateKey"
ROUNDS = 8
DIGITS, LOWER, UPPER = ALPHABETS = string.digits, string.ascii_lowercase, string.ascii_uppercase

# Surrogate names by script and gender, and family names by script.
GIVEN = {
    ("latin", "f"): "Alma Clara Edith Flora Greta Helen Irma Julia Laura Marta Nora Olga Paula Rosa Vera".split(),
    ("latin", "m"): "Adam Bruno Carl David Erik Felix Georg Hugo Ivan Jonas Leon Martin Oscar Paul Viktor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Лев Максим Олег Пётр".split(),
}
FAMILY = {
    ("latin", ""): ("Abel Berg Costa Dorn Ebert Falk Grant Holm Iversen Jansen Keller Lind Moreau Novak "
                    "Olsen Perez Quist Romano Stern Torres Ulrich Vidal Weber Young Ziegler").split(),
    ("cyrillic", "m"): "Белов Волков Громов Жуков Зимин Крылов Лебедев Орлов Соколов Фомин".split(),
    ("cyrillic", "f"): "Белова Волкова Громова Жукова Зимина Крылова Лебедева Орлова Соколова Фомина".split(),
}
# Made-up names: syllables and endings by script, gender and whether it is a family name.
SYLLABLES = {"latin": "ba do fe ka li mo nu ra se ti".split(), "cyrillic": "ба до ве ка ли мо ну ра се ти".split()}
ENDINGS = {("latin", "f", False): "na", ("latin", "m", False): "n", ("cyrillic", "f", False): "на",
           ("cyrillic", "m", False): "н", ("latin", "f", True): "rt", ("latin", "m", True): "rt",
           ("cyrillic", "f", True): "нова", ("cyrillic", "m", True): "нов"}
TITLES = {
    "m": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"],
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}

_NAME_WORD = r"[^\W\d_a-zà-öø-ÿа-яё][a-zà-öø-ÿа-яё]+(?:-[^\W\d_a-z][^\W\d_]+)?"
# Patterns in order of precedence; the group "v" is what gets replaced.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*(?P<v>[A-Za-z0-9+/=\s]+)-----END",
    "secret": (r"(?i:\b(?:password|passwd|secret|token|api[_-]?key|access[_-]?key))\s*[=:]\s*"
               r"[\"']?(?P<v>[^\s\"',;]{6,})"),
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)(?P<v>[A-Z0-9]{16})(?![A-Za-z0-9])",
    "email": r"(?<![\w.+%-])(?P<v>[\w+%-][\w.+%-]*@[^\W_](?:[\w-]*\.)+[^\W\d_]{2,})",
    "iban": r"(?<![A-Za-z0-9])(?P<v>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "card": r"(?<![\w.-])(?P<v>\d(?:[ -]?\d){12,})(?![\w-])",
    "phone": (r"(?<![\w+])\+\d{1,3}(?P<v>[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)"
              r"|(?<![\w+.-])(?P<w>\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])"),
    "national_id": r"(?<![\w-])(?P<v>\d{3}-\d{2}-\d{4})(?![\w-])",
    "ip_address": r"(?<![\w.])(?P<v>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)",
    "person": rf"\b(?P<title>{'|'.join(_GENDER)})\b\.? (?P<v>{_NAME_WORD}(?: {_NAME_WORD})?)",
}
_COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
# What a text with an entity of the kind has somewhere; quick to look for.
_NEEDS = {kind: re.compile(needed) for kind, needed in {
    "private_key": "PRIVATE KEY", "secret": "[=:]", "email": "@", "access_key": "A[KS]IA",
    "iban": r"[A-Z]\d\d", "card": r"\d[ -]?\d", "phone": r"\d[ .-]?\d", "national_id": r"\d-\d",
    "ip_address": r"\d\.\d", "person": f"(?:{'|'.join(_GENDER)})\\b"}.items()}


class Entity(NamedTuple):
    start: int
    end: int
    kind: str
    text: str
    gender: str


def _luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus itself a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _valid_card(text: str) -> bool:
    plain = re.sub(r"[ -]", "", text)
    return _luhn_digit(plain[:-1]) == plain[-1]


def _plausible(kind: str, text: str) -> bool:
    if kind not in ("secret", "email", "person") and not text.isascii():
        return False  # digits of other scripts
    plain = re.sub(r"[ -]", "", text)
    if kind == "card":
        return len(plain) == 16 or _valid_card(text)
    if kind == "iban":
        return _iban_check(plain[:2], plain[4:]) == plain[2:4]
    return True


def _cards(run: str) -> list[tuple[int, int]]:
    """Card numbers in a run of digit groups, which may hold an expiry date or
    a security code besides. Valid and long numbers come first."""
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    spans = []
    for i, (start, _) in enumerate(groups):
        digits, short = 0, False
        for a, end in groups[i:i + 19]:
            # Inside a longer run, only the last group of a card is short.
            if (digits := digits + end - a) > 19:
                break
            if digits >= 13 and (not short or end - start == len(run)) and _plausible("card", run[start:end]):
                spans.append((not _valid_card(run[start:end]), -digits, start, end))
            short |= end - a < 4
    chosen: list[tuple[int, int]] = []
    for _, _, start, end in sorted(spans):
        if all(end <= a or start >= b for a, b in chosen):
            chosen.append((start, end))
    return sorted(chosen)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the upper-case words around them."""
    at = 0
    while m := _COMPILED["iban"].search(text, at):
        start, end = m.span("v")
        ends = [end, *(start + i for i in range(end - start - 1, 14, -1) if text[start + i] == " ")]
        end = next((e for e in ends if _plausible("iban", text[start:e])), 0)
        if end:
            yield start, end
        at = end or start + 4  # a number may begin inside what was refused


def _candidates(kind: str, text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and gender of what may be an entity of the kind."""
    if kind == "iban":
        yield from ((start, end, "") for start, end in _ibans(text))
        return
    for m in _COMPILED[kind].finditer(text):
        start, end = m.span("w" if kind == "phone" and m["v"] is None else "v")
        if kind == "card":
            yield from ((start + a, start + b, "") for a, b in _cards(m["v"]))
        elif _plausible(kind, text[start:end]):
            yield start, end, _GENDER[m["title"]] if kind == "person" else ""


def find_entities(text: str) -> list[Entity]:
    """Entities of one text in order, without overlaps."""
    found: list[Entity] = []
    taken: list[tuple[int, int]] = []  # sorted, without overlaps
    for kind in PATTERNS:
        if not _NEEDS[kind].search(text):
            continue
        for start, end, gender in _candidates(kind, text):
            at = bisect_left(taken, (end,))
            if not at or taken[at - 1][1] <= start:
                taken.insert(at, (start, end))
                found.append(Entity(start, end, kind, text[start:end], gender))
    return sorted(found + _untitled(text, found))


def _untitled(text: str, found: list[Entity]) -> list[Entity]:
    """Mentions without a title of the people in ``found``."""
    words = {w for e in found if e.kind == "person" for w in e.text.split(" ")}
    if not words:
        return []
    word = f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"
    taken = sorted((e.start, e.end) for e in found)
    mentions = []
    for m in re.finditer(rf"(?<![\w-]){word}(?: {word})*(?![\w-])", text):
        at = bisect_left(taken, (m.end(),))
        if not at or taken[at - 1][1] <= m.start():
            mentions.append(Entity(m.start(), m.end(), "person", m[0], ""))
    return mentions


def _keyed(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=32).digest())


@cache
def _script(character: str) -> str:
    """Letters or digits of the same kind from the character's part of its script."""
    first, kind = ord(character) & ~63, category(character)
    return "".join(c for c in map(chr, range(first, first + 64)) if category(c) == kind)


def permute(text: str, key: bytes, tweak: str, alphabets: Sequence[str] = ALPHABETS) -> str:
    """Keyed one-to-one map of all strings that have the format of ``text``.

    Each character of an alphabet is replaced by one of the same alphabet, letters
    and digits of other scripts by such of their own, and every other character
    stays. A Feistel network over mixed-radix numbers.
    """
    at = [(i, a) for i, c in enumerate(text)
          if (a := next((a for a in alphabets if c in a), _script(c) if c.isalnum() else None))]
    halves = [at[::2], at[1::2]]
    values, sizes = [0, 0], [1, 1]
    for side in (0, 1):
        for i, a in halves[side]:
            values[side] = values[side] * len(a) + a.index(text[i])
            sizes[side] *= len(a)
    shape = "".join(str(alphabets.index(a)) if a in alphabets else a[0] for _, a in at)
    for step in range(ROUNDS):
        side = step % 2
        values[side] = (values[side] + _keyed(key, tweak, shape, step, values[1 - side])) % sizes[side]
    out = list(text)
    for side in (0, 1):
        for i, a in reversed(halves[side]):
            values[side], digit = divmod(values[side], len(a))
            out[i] = a[digit]
    return "".join(out)


def _refill(shape: str, characters: str) -> str:
    """``characters`` in the places that ``shape`` has letters and digits."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _card(text: str, key: bytes, tweak: str) -> str:
    digits = re.sub(r"\D", "", text)
    if _luhn_digit(digits[:-1]) == digits[-1]:
        body = permute(digits[:-1], key, tweak)
        return _refill(text, body + _luhn_digit(body))
    new = permute(digits, key, tweak)
    while _luhn_digit(new[:-1]) == new[-1]:  # invalid numbers stay invalid
        new = permute(new, key, tweak)
    return _refill(text, new)


def _iban(text: str, key: bytes, tweak: str) -> str:
    plain = text.replace(" ", "")
    account = permute(plain[4:], key, tweak)
    return _refill(text, plain[:2] + _iban_check(plain[:2], account) + account)


def _ip_address(text: str, key: bytes, tweak: str) -> str:
    octets = "".join(chr(int(o)) for o in text.split("."))
    return ".".join(str(ord(c)) for c in permute(octets, key, tweak, ["".join(map(chr, range(256)))]))


def _email(text: str, key: bytes, tweak: str) -> str:
    # Below the reserved name "example" no address belongs to anybody.
    return permute(text.lower(), key, tweak) + ".example"


def _phone(text: str, key: bytes, tweak: str) -> str:
    return _refill(text, permute(re.sub(r"\D", "", text), key, tweak))


def _secret(text: str, key: bytes, tweak: str) -> str:
    if re.fullmatch(r"[0-9a-f]+", text):
        return permute(text, key, tweak, [DIGITS + "abcdef"])
    return permute(text, key, tweak)


SURROGATES: dict[str, Callable[[str, bytes, str], str]] = {
    "card": _card, "iban": _iban, "ip_address": _ip_address, "email": _email, "phone": _phone,
    "secret": _secret, "private_key": permute, "access_key": permute, "national_id": permute}


def _names_for(word: str, gender: str, family: bool, key: bytes) -> Iterator[str]:
    """Surrogates for a name word, best first: the list from a keyed place on,
    then made-up names without end."""
    script = "cyrillic" if re.search("[а-яё]", word) else "latin"
    names = FAMILY.get((script, ""), FAMILY.get((script, gender))) if family else GIVEN[script, gender]
    at = _keyed(key, "person", family, word) % len(names)
    yield from names[at:] + names[:at]
    for n in count():
        made = _keyed(key, "made-up", family, word, n)
        syllables = [SYLLABLES[script][made // 10**i % 10] for i in range(3 + n // 100)]
        yield "".join(syllables).capitalize() + ENDINGS[script, gender, family]


def _name_surrogates(entities: list[Entity], key: bytes) -> dict[str, str]:
    """One surrogate for each name word of a document, no two alike, so that a
    person named in full, by family name or without a title stays the same."""
    people = [e for e in entities if e.kind == "person" and e.gender]
    taken = {word for e in people for word in e.text.split(" ")}
    chosen: dict[str, str] = {}
    for e in people:
        words = e.text.split(" ")
        for i, word in enumerate(words):
            if word not in chosen:
                chosen[word] = next(new for new in _names_for(word, e.gender, i == len(words) - 1, key)
                                    if new not in taken)
                taken.add(chosen[word])
    return chosen


def _masked(text: str, key: bytes) -> str:
    """Letters in place of a secret that has no other surrogate of its own format."""
    letters = _keyed(key, "masked", text)
    return "".join(LOWER[letters // 26**(i % 50) % 26] for i in range(max(8, len(text))))


def _identity(entity: Entity) -> tuple[str, str]:
    """Two mentions with an equal identity are the same entity."""
    if entity.kind in ("card", "phone", "iban"):
        return entity.kind, re.sub(r"\W", "", entity.text)
    return entity.kind, entity.text.lower() if entity.kind == "email" else entity.text


def replace_entities(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and where they are in it (in code points)."""
    entities = find_entities(text)
    originals = {_identity(e) for e in entities}
    names = _name_surrogates(entities, key)
    owner: dict[tuple[str, str], tuple[str, str]] = {}
    out, spans, at, length = [], [], 0, 0
    for e in entities:
        own, attempt = _identity(e), 0
        while e.kind != "person":
            new = SURROGATES[e.kind](e.text, key, f"{e.kind}{attempt or ''}")
            identity = _identity(e._replace(text=new))
            free = owner.get(identity, own) == own and identity not in originals
            if free or attempt == 100:  # a short secret may have no free surrogate left
                break
            attempt += 1
        if e.kind != "person" and identity == own:
            new = _masked(e.text, key)  # never the original
        if e.kind == "person":
            new = " ".join(names[word] for word in e.text.split(" "))
        else:
            owner[identity] = own
        out += [text[at:e.start], new]
        length += e.start - at
        spans.append({"kind": e.kind, "start": length, "length": len(new)})
        at, length = e.end, length + len(new)
    return "".join([*out, text[at:]]), spans


RESULT = "struct<text string, entities array<struct<kind string, start int, length int>>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def session_key(spark: SparkSession) -> str:
    """The key that the session names in ``spark.aerolith.surrogateKey``.

    Without one, each call makes a key that nobody knows: originals cannot be
    restored from surrogates, nor two runs be linked.
    """
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def surrogates(text: str | Column, key: str) -> Column:
    """``struct<text, entities>``: the text with every entity replaced, and the
    kind and place of each surrogate. A NULL text stays NULL, without entities."""
    secret = blake2b(key.encode()).digest()

    def replaced(column: pa.Array) -> pa.Array:
        done = [(None, []) if (t := value.as_py()) is None else replace_entities(t, secret)
                for value in column]
        return pa.StructArray.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], _SPANS)],
            ["text", "entities"])

    return F.arrow_udf(replaced, RESULT)(text)


def replace_private_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text column; all other columns stay."""
    return docs.withColumn(text, surrogates(text, key)["text"])


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates: ``doc_id, text, n_entities, entities``."""
    docs = read_table(spark, root, "documents").select("doc_id", surrogates("text", session_key(spark)).alias("new"))
    return docs.select("doc_id", "new.text", F.size("new.entities").cast("long").alias("n_entities"),
                       "new.entities")
