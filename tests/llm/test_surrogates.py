"""All names, numbers and addresses here are made up for the tests."""

import random
import re

from topicgraph.llm import surrogates as S

KEY = b"a key made up for the tests"


def test_cycle_visits_every_number_once():
    for size in (2, 3, 17, 1000):
        x, seen = 0, []
        for _ in range(size):
            x = S.next_in_cycle(x, size, KEY)
            seen.append(x)
        assert sorted(seen) == list(range(size)) and seen[0] != 0


def test_surrogates_keep_type_and_format():
    rng = random.Random(8)
    for _ in range(60):
        card = "".join(rng.choices("0123456789", k=16))
        new = S.surrogate("card", card, KEY)
        assert new != card and len(new) == 16 and S._luhn(new) == S._luhn(card)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", S.surrogate("phone", "+1 (017) 555-7713", KEY))
    mail = S.surrogate("email", "Jo.34@Mail7.example.com", KEY)
    assert re.fullmatch(r"[A-Z][a-z]\.\d\d@[A-Z][a-z]{3}\d\.[a-z]{7}\.com", mail)
    assert S.surrogate("email", "JO.34@MAIL7.EXAMPLE.COM", KEY) == mail.upper()
    assert S.surrogate("name", "Emma", KEY) in S.NAMES["female", "Latin"]
    assert S.surrogate("name", "Иван", KEY) in S.NAMES["male", "Cyrillic"]
    names = [n for group in S.NAMES.values() for n in group]
    assert len(names) > 800 and len({S.surrogate("name", n, KEY) for n in names}) == len(names)
    assert S.surrogate("secret", "AB" * 20, KEY) == S.surrogate("secret", "ab" * 20, KEY).upper()
    assert S.surrogate("email", "jo@a.com", KEY) != S.surrogate("email", "jo@a.com", b"another key")


def test_distinct_entities_stay_distinct():
    phones = [f"+1 (555) 01{a}-{b:04d}" for a in range(2) for b in range(0, 10_000, 7)]
    assert len({S.surrogate("phone", p, KEY) for p in phones}) == len(phones)


def test_a_phone_number_has_one_surrogate_in_all_formats():
    digits = lambda number: re.sub(r"\D", "", S.surrogate("phone", number, KEY))
    assert len({digits(n) for n in ("+1 (017) 555-7713", "+10175557713", "+1 017.555.7713", "+1-017-555-7713")}) == 1
    german = {digits(n).removeprefix("00").removeprefix("49").lstrip("0") for n in ("+49 30 1234567", "+49 (0)30 1234567", "0049301234567", "030/1234567")}
    assert len(german) == 1 and S.surrogate("phone", "+49 30 1234567", KEY).startswith("+49 ")
    numbers = [f"+{code}{n}" for code in (1, 49, 353) for n in range(10_000, 10_900)]
    assert len({digits(n) for n in numbers}) == len(numbers)


#: Made-up personal data in made-up sentences, by kind. What must go stands in brackets.
LABELLED = {
    "name": """[Emma Stone] left early.|We met [John Smith] there.|Ask [Priya Raghunathan] about it.|Dear Mr. [Okonkwo], thanks.|[Hans-Peter Krämer] kam spät.
        Signed, [Mary J. Blythe]|Es sprach Frau [Öztürk].|Por fin llegó [María del Carmen Ruiz].|[Zendaya Johnson] sang.|[Wei Zhang] wrote it.
        Пришёл [Иван Петров].|[Ludwig van Aalst] painted.|[Oluwaseun Adeyemi] called.|[Siobhan Gallagher] agreed.|I saw [Emma] today.""",
    "phone": """Call [(017) 555-7713] now.|at [+1 017 555 7713]|or [555-010-4477].|Tel. [030 1234567]|Ruf [0171/2345678] an|au [01 23 45 67 89] demain
        [+49 (0)30 1234567]|[+34612345678]|phone: [555-7713]|móvil [612 345 678]|[0044 20 7946 0958]|mon fixe, [04.99.00.11.22]|[612 345 679] es mío""",
    "iban": """Pay [DE89 3704 0044 0532 0130 00] today|[GB82WEST12345698765432]|to [fr1420041010050500013m02606] now|[ES91 2100 0418 4502 0005 1332]""",
    "ipv6": """from [2001:db8::1]|[2a00:1450:4001:81b::200e] answered|host [fe80::1ff:fe23:4567:890a]|[2001:0db8:85a3:0000:0000:8a2e:0370:7334]""",
    "id": """SSN [123-45-6789]|DNI [12345678Z]|NIE [X1234567L]|CPF [123.456.789-09]|NINO [QQ 12 34 56 C]|[RSSMRA85T10A562S]|passport no. [C01X00T47]|PESEL: [44051401359]
        [850101-2234567]|numéro [1 85 05 78 006 084 36]|my number is [44051401358]""",
    "secret": """AKIA[IOSFODNN7EXAMPLE]|ghp_[16C7e42F292c6912E7710c838347Ae178B4a]|password = "[hunter2horse]"|key [Zk3vQ9xLr7Tb2NwY8cJd5Hf1] here|sk_live_[4eC39HqLyjWDarjtT1zdp7dc]
        eyJ[hbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.dozjgNryP4J3jVmNHl0w5N]|[3F2504E04F8911D39A0C0305E82C3301]|the phrase is [correct horse battery]""",
}


def test_recall_on_labelled_texts():
    """Not found are persons of whom no name is listed, and numbers and phrases that nothing tells from others."""
    found = {}
    for kind, texts in LABELLED.items():
        texts = re.split(r"\||\n\s+", texts)
        right = 0
        for text in texts:
            plain = re.sub(r"[\[\]]", "", text)
            want = (text.index("["), text.index("]") - 1)
            covered = any(a <= want[0] and want[1] <= b for _, a, b in S.find_entities(plain))
            right += covered
        found[kind] = (right, len(texts))
    least = {"name": (12, 15), "phone": (12, 13), "iban": (4, 4), "ipv6": (4, 4), "id": (10, 11), "secret": (7, 8)}
    assert all(found[kind] >= least[kind] for kind in LABELLED), found


def test_other_texts_stay():
    """Dates, versions, sums, code and headings are nobody's data."""
    for text in (
        "On 2024-01-15 and 01.02.2024, from 1990-2000.", "version 1.2.3, 12:30:45, std::vector and a::b", "1.234.567,89 or 12,000,000 of 3.14159265",
        "getUserById2FromDatabase in docs/Guide2/intro-to-something", "The New York Times In Paris", "Der Hund und die Katze", "pages 123-145 (2019) 12",
        "2024-Annual-Report-Final-Version", "The Apache License And The GNU General Public License",
    ):
        assert S.find_entities(text) == []


def test_accounts_and_addresses_keep_their_kind():
    new = S.surrogate("iban", "DE89 3704 0044 0532 0130 00", KEY)
    assert new.startswith("DE") and S._iban_rest(new) == 1 and new.replace(" ", "") == S.surrogate("iban", "DE89370400440532013000", KEY)
    assert S.surrogate("ipv6", "2001:db8::1", KEY) == S.surrogate("ipv6", "2001:0DB8:0::0001", KEY)
    assert S.surrogate("name", "Emma Stone", KEY).upper() == S.surrogate("name", "EMMA STONE", KEY)
    assert S.surrogate("name", "Emma Stone", KEY).split()[1] == S.surrogate("name", "Stone", KEY) != "Stone"


def test_texts(spark):
    text = 'Write to the.9@mail1.example.com or 10.0.0.7, call +1 (017) 555-7713!! token = "' + "a9" * 20 + '" 9807915762804490 Emma Stone 4.0.'
    texts = [text, "é " + text.upper(), None, "", "nothing 42 here, 3.5 or 1.2.3", "w " * 200_000 + "1.2.3.4."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, replaced int")
    rows = S.replace_entities(docs, KEY).orderBy("doc_id").collect()
    assert [r.kind for r in rows[0].replaced] == ["email", "ip", "phone", "secret", "card", "name"]
    cut = lambda r: [r.text[x.start : x.end].lower() for x in r.replaced]
    assert cut(rows[1]) == cut(rows[0])
    for old in ("the.9@", "10.0.0.7", "555-7713", "a9a9", "98079157", "Emma", "Stone"):
        assert old in text and old not in rows[0].text
    assert rows[0].text.endswith(" 4.0.") and rows[0].text.startswith("Write to ")
    assert [r.text for r in rows[2:5]] == texts[2:5] and len(rows[5].replaced) == 1
    assert S.replace_entities(docs.limit(0), KEY).count() == 0
