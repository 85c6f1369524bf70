"""Replace personal data by keyed surrogates of the same kind and format.

Each entity is taken as a number in the space of all strings of its format, and a keyed
permutation of that space gives its surrogate. A permutation never maps two entities to one
surrogate, gives the same entity the same surrogate in every document, and needs no table that
tasks would have to share. It is built as one cycle, so nothing is replaced by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from ipaddress import IPv6Address, IPv6Network, ip_address, ip_network
from unicodedata import decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.names import GROUPS, NAMES, PARTICLES, find_names
from topicgraph.llm.words import text_slices, utf8

#: How many characters an IBAN has in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: Networks of IPv6 addresses that can be somebody's. An address stays in the smallest one that it is in.
NETWORKS = [ip_network(n) for n in ("2001:db8::/32", "fe80::/10", "fc00::/7", "2000::/3")]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _iban_rest(text: str) -> int:
    """What is left when an IBAN is divided by 97: 1 if its check digits are right."""
    plain = re.sub(r"[ -]", "", text)
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _network(text: str) -> IPv6Network | None:
    try:
        return next((n for n in NETWORKS if ip_address(text) in n), None)
    except ValueError:
        return None


def _random_looking(text: str) -> bool:
    """Whether letters of both cases and digits are mixed as in a key, not as in words joined together."""
    changes = len(re.findall(r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])", text))
    return changes > 0.25 * len(text) and all(re.search(c, text) for c in ("[a-z]", "[A-Z]", "[0-9]"))


def _dated(text: str) -> bool:
    return re.match(r"\d\d?([./ -])\d\d?\1(?:19|20)\d\d", text) is not None


#: (kind, what stands before the entity and is kept, the entity, a test that it must pass), in order of precedence.
RULES: list[tuple[str, str, str, Callable[[str], object] | None]] = [
    ("email", "", r"(?<![.+-])[^\W_][\w.+-]*@[^\W_][\w-]*(?:\.[^\W_][\w-]*)*\.[^\W\d_]{2,}", None),
    ("iban", "", "(?i:" + "|".join(rf"(?:{'|'.join(c.split())})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()) + r")(?!\w)", lambda s: s.isascii() and _iban_rest(s) == 1),
    ("secret", "", r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])", None),
    ("secret", r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|[sprw]k[-_](?:live_|test_|proj-|ant-)?|hf_|npm_|SG\.)", r"[A-Za-z0-9_.-]{15,}[A-Za-z0-9_]", lambda s: re.search("[0-9]", s)),
    ("secret", r"eyJ", r"[\w-]{8,}\.[\w-]{8,}(?:\.[\w-]+)?", str.isascii),
    ("secret", r"(?i:password|passwd|passwort|contraseña|pwd|secret|(?:api|access|private|secret)[_ -]?key|(?:auth|access)?[_ -]?token)[\"']? ?[:=] ?[\"']?", r"[!#-&*-+./\-0-9:<-Z^_a-z~]{7,}[!#$%&*+/0-9=?@A-Z^_a-z~]", lambda s: re.search("[0-9]", s)),
    ("secret", "", r"(?<![/.@=+-])[A-Za-z0-9_+/-]{20,}={0,2}(?![\w/.@]\w)", _random_looking),
    ("ipv6", "", r"(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{4,39}(?<!:)(?![\w:]|\.\d)|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]{1,34}::(?![\w:])", _network),
    ("ip", "", r"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)", None),
    ("id", "", r"(?:\d{3}[ -]\d\d[ -]\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d|\d{3}-\d{3}-\d{3}[ -]\d\d|(?:\d\d)?\d{6}[-+]\d{4}(?:\d{3})?)(?![\w-])", None),
    ("id", "", r"(?:[A-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D]|(?:\d{8}|[XYZ]-?\d{7})-?[A-Z]|[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]|[A-Z]{4}\d{6}[HM][A-Z]{5}[A-Z0-9]\d|[A-Z]{5}\d{4}[A-Z]|\d{17}[Xx]|[12] \d\d (?:0[1-9]|1[0-2]) \d[\dAB] \d{3} \d{3}(?: \d\d)?)(?!\w)", None),
    ("id", r"(?i:ssn|social security|passport|reisepass|pasaporte|passeport|(?:national |tax |personal )?id|dni|nie|nif|pesel|steuer-?id|ausweis|driver'?s licen[cs]e|инн|паспорт)(?i:[ -]?(?:number|nummer|no|nr|núm|card))?\.?(?: is| ist| es)?[ :#=]{1,3}", r"(?=[A-Z]{0,3}[ -]?\d)[A-Z0-9](?:[ -]?[A-Z0-9]){5,17}(?!\w)", None),
    ("card", "", r"(?:\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?!\w)", None),
    ("phone", "", r"\+[17](?:[ .()/-]{0,3}\d){10}(?!\w)|(?:\+|00)[1-9](?:[ .()/-]{0,3}\d){6,14}(?!\w)", None),
    ("phone", "", r"(?:1[ .-]?)?\((?!(?:19|20)\d\d\))\d{2,5}\)[ ./-]?\d{2,5}(?:[ ./-]?\d{2,5}){1,3}(?!\w)|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])", None),
    ("phone", "", r"0[1-9](?:[ ./-]?\d){7,10}(?![\w-]|\.\d)", lambda s: not _dated(s)),
    ("phone", r"(?i:tel|phone|telephone|telefon|teléfono|téléphone|mobile|mobil|móvil|cell|handy|fax|call|whatsapp|тел|телефон)(?i:[ -]?(?:number|nummer|no|nr))?\.?(?: is| ist| es| at)?[ :#=]{1,3}", r"\(?\d(?:[ ./()-]{0,2}\d){5,13}(?!\w)", lambda s: not _dated(s)),
]
FOUND = re.compile(r"(?<![^\W_])(?:" + "|".join(f"(?P<r{i}>{before}{entity})" for i, (_, before, entity, _) in enumerate(RULES)) + ")")
#: Every entity but a name has one of these, and begins at one of those places.
MARK = re.compile(r"(?<!\d)\d|@|::")
BEGIN = re.compile(r"(?<![^\W_])[\w(+:]")
EACH = [re.compile(rf"(?<![^\W_]){before}(?P<entity>{entity})") for _, before, entity, _ in RULES]
#: The calling codes of one and two digits; all others have three. None begins with another one.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
HEXADECIMAL = re.compile("[0-9a-f]{32,}|[0-9A-F]{32,}")
VOWELS, CONSONANTS = "aeiouy", "bcdfghjklmnpqrstvwxz"


def _shuffle(x: int, size: int, key: bytes, back: bool) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until it falls below."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        a, b = x >> half, x & mask
        for k in reversed(range(6)) if back else range(6):
            if back:
                a, b = b, a
            mixed, n = b"", 0
            while len(mixed) < width:
                mixed += blake2b(b.to_bytes(width, "big") + bytes([k, n]), key=key, digest_size=min(64, width)).digest()
                n += 1
            a ^= int.from_bytes(mixed[:width], "big") & mask
            if not back:
                a, b = b, a
        x = a << half | b
        if x < size:
            return x


def next_in_cycle(x: int, size: int, key: bytes) -> int:
    """The successor of x in a keyed cycle through all numbers below ``size``."""
    return _shuffle((_shuffle(x, size, key, False) + 1) % size, size, key, True)


def _spelled(text: str, alphabets: list[str], key: bytes, like: Callable[[str], object] = lambda _: None) -> str:
    """The surrogate of a string whose characters each come from an alphabet of their own, and are a fixed
    one where that is empty. ``like`` gives what the surrogate must have in common with the original."""
    free = [(i, a) for i, a in enumerate(alphabets) if a]
    size, x = 1, 0
    for i, a in free:
        x, size = x * len(a) + a.index(text[i]), size * len(a)
    wanted = like(text)
    while True:
        x = next_in_cycle(x, size, key)
        out, rest = list(text), x
        for i, a in reversed(free):
            rest, digit = divmod(rest, len(a))
            out[i] = a[digit]
        if like(found := "".join(out)) == wanted:
            return found


def _phone(text: str, key: bytes) -> str:
    """The surrogate of a phone number: the digits after its country code and leading zeros are permuted.

    Signs play no part in it, nor does a country code or zero before the number, so all ways to
    write a number get the same new digits.
    """
    digits = re.sub(r"\D", "", text)
    fixed = 0
    if text.startswith(("+", "00")):
        fixed = CALLING_CODE.match(digits, 0 if text[0] == "+" else 2).end()
    elif re.match(r"1[ .(-]", text):
        fixed = 1
    number = digits[fixed:].lstrip("0")
    if not number:
        return text
    least = 10 ** (len(number) - 1)
    new = str(least + next_in_cycle(int(number) - least, 9 * least, key))
    out = iter(digits[: len(digits) - len(number)] + new)
    return "".join(next(out) if c in DIGITS else c for c in text)


def _name(word: str, key: bytes) -> str:
    """The surrogate of one word of a name: of its list, or else made of other vowels and consonants."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in word)
    if group := GROUPS.get(low):
        names = [n.lower() for n in NAMES[group]]
        new = NAMES[group][next_in_cycle(names.index(low), len(names), blake2b(" ".join(group).encode(), key=key).digest())]
        return new.upper() if word.isupper() else new
    kinds = [VOWELS if c in VOWELS else CONSONANTS if c in CONSONANTS else _alphabet(c) for c in low]
    if len(word) == 1:
        kinds = [LETTERS if low in LETTERS else _alphabet(low)]
    new = _spelled(low, kinds, key, lambda s: s in GROUPS) if any(kinds) else low
    return "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for c, n in zip(word, new, strict=True))


def _iban(text: str, key: bytes) -> str:
    """Another account of the same country, with the right check digits."""
    at = [i for i, c in enumerate(text) if c not in " -"]
    new = list(_spelled(text, ["" if i in at[:4] else DIGITS if c in DIGITS else LETTERS if c in LETTERS else "" for i, c in enumerate(text)], key))
    new[at[2]] = new[at[3]] = "0"
    new[at[2]], new[at[3]] = f"{98 - _iban_rest(''.join(new)):02}"
    return "".join(new)


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """What ``entity`` is replaced by. It depends on nothing but the arguments.

    E-mail addresses keep their signs and top-level domain, phone numbers their country code and
    signs, card numbers whether their check digit is right, IBANs their country, addresses whether
    they are public, names their gender and script. Upper and lower case stay as they are; a
    spelling in other case is the same entity, except for secrets that have both.
    """
    plain = "".join(str(decimal(c)) if c.isdecimal() else c for c in entity)
    if plain != entity:
        new = surrogate(kind, plain, key)
        zeros = {ord(c) - decimal(c) for c in entity if c.isdecimal()}
        return "".join(chr(max(zeros) + int(c)) if c in DIGITS else c for c in new)
    low = "".join(c.lower() if c.isascii() else c for c in entity)
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "name":
        return re.sub(r"[^\W\d_]+", lambda m: m[0] if re.fullmatch(PARTICLES, m[0]) else _name(m[0], key), entity)
    if kind == "ip":
        x = int(ip_address(".".join(str(int(p)) for p in low.split("."))))
        public = ip_address(x).is_global
        while ip_address(x := next_in_cycle(x, 1 << 32, key)).is_global != public:
            pass
        return str(ip_address(x))
    if kind == "ipv6":
        inside, x = _network(low), int(ip_address(low))
        first = int(inside.network_address)
        while _network(str(new := IPv6Address(x := first + next_in_cycle(x - first, inside.num_addresses, key)))) != inside:
            pass
        return str(new)
    if kind == "secret":
        if HEXADECIMAL.fullmatch(entity):
            out = _spelled(low, [HEX] * len(low), key)
            return out.upper() if entity.upper() == entity else out
        kinds = [next((a for a in (DIGITS, LETTERS, LETTERS.upper()) if c in a), "") for c in entity]
        return _spelled(entity, kinds, key, lambda s: HEXADECIMAL.fullmatch(s) is not None)
    if kind == "phone":
        return _phone(low, key)
    if kind == "card":
        return _spelled(low, [DIGITS if c in DIGITS else "" for c in low], key, lambda s: _luhn(re.sub(r"\D", "", s)))
    if kind == "iban":
        out = _iban(low, key)
    else:
        end = low.rindex(".") if kind == "email" else len(low)
        kinds = [DIGITS if c in DIGITS else LETTERS if c in LETTERS else _alphabet(c) for c in low[:end]]
        out = _spelled(low, kinds + [""] * (len(low) - end), key)
    return "".join(n.upper() if c.isascii() and c.isupper() else n for c, n in zip(entity, out, strict=True))


def _alphabet(letter: str) -> str:
    """The lower-case letters of the same script block as a letter beyond ASCII; empty for other characters."""
    if letter.isascii() or not letter.isalpha():
        return ""
    start = ord(letter) & ~0x1F
    near = "".join(c for c in map(chr, range(start, start + 32)) if c.isalpha() and c.islower() == letter.islower())
    return near if len(near) > 1 else ""


def _entity_at(text: str, at: int) -> tuple[str, int, int] | None:
    """The entity found by the first rule that holds at a place of ``text``."""
    if m := FOUND.match(text, at):
        for i in range(int(m.lastgroup[1:]), len(RULES)):
            kind, _, _, right = RULES[i]
            one = EACH[i].match(text, at)
            if one and (right is None or right(one["entity"])):
                return kind, *one.span("entity")
    return None


def find_entities(text: str, numbers: bool = True) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in ``text``, in order. Without ``numbers``, only names are looked for."""
    found, at = [], 0
    while numbers and (mark := MARK.search(text, at)):
        # An entity may begin some words before its first mark, with what tells its kind.
        low, first = max(at, mark.start() - 200), mark.start()
        for _ in range(6):
            first = max(low, text.rfind(" ", low, first))
        at = mark.end()
        for begin in BEGIN.finditer(text, first, at):
            if one := _entity_at(text, begin.start()):
                found.append(one)
                at = one[2]
                break
    names, k = [], 0
    for start, end in find_names(text):
        while k < len(found) and found[k][2] <= start:
            k += 1
        if k == len(found) or found[k][1] >= end:
            names.append(("name", start, end))
    return sorted(found + names, key=lambda x: x[1])


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and replaced: the kind and place (in the new text) of each one.

    Entities are e-mail and IP addresses, phone numbers, card numbers, IBANs, national id numbers,
    passwords and keys, and names of persons in scripts that have capital letters. Null stays
    null. A column replaced that ``docs`` has is replaced. Who knows ``key`` (up to 64 bytes) can
    find out the originals.
    """
    docs = docs.drop("replaced")
    place = "struct<kind:string,start:int,end:int>"
    starts = np.zeros(256, bool)
    starts[[ord(c) for c in DIGITS + "@:"]] = True
    # The first bytes of digits in other scripts are those of letters too.
    starts[0xD9:0xF5] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], str] = {}
        for part in text_slices(batches):
            data, offsets = utf8(part.column("text"))
            marks = np.r_[0, np.cumsum(starts[data])][offsets]
            texts, places = part.column("text").to_pylist(), []
            for row, text in enumerate(texts):
                spots: list[tuple[str, int, int]] = []
                places.append(spots)
                if not text:
                    continue
                out, at, size = [], 0, 0
                for kind, start, end in find_entities(text, marks[row] < marks[row + 1]):
                    if len(seen) > 100_000:
                        seen.clear()
                    old = text[start:end]
                    new = seen.get((kind, old)) or seen.setdefault((kind, old), surrogate(kind, old, key))
                    out += [text[at:start], new]
                    size += start - at
                    spots.append((kind, size, size + len(new)))
                    size, at = size + len(new), end
                texts[row] = "".join([*out, text[at:]])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            i = part.schema.get_field_index("text")
            part = part.set_column(i, "text", pa.array(texts, part.schema.field(i).type))
            found = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spots] for spots in places], kinds)
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "replaced"])

    return docs.mapInArrow(run, docs.limit(0).withColumn("replaced", F.expr(f"cast(null as array<{place}>)")).schema)
