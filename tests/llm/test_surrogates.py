import re

from carepulse.llm import surrogates

# All personal data below is made up for these tests.


def luhn(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def replaced(df):
    return [r.text for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()]


def test_format_and_coreference(documents):
    rows = ["Write to Anna.Lee9@mail3.example.com. Or anna.lee9@mail3.example.com, from 10.200.3.44", "Call +1 (222) 555-0100 or 222-555-0100",
            "Card 4111 1111 1111 1111 or 4111111111111112", "SSN 123-45-6789", "Mrs. Anna Miller and Mr. Miller, госпожа Анна Иванова",
            "Version 2.0 of 2019-01-01, 12345 words, a1b2c3", None, ""]
    got = replaced(documents(rows))
    mail = re.findall(r"[a-z]{4}\.[a-z]{3}[0-9]@example\.(?:com|net|org)", got[0])
    assert len(mail) == 2 and mail[0] == mail[1] and "anna" not in got[0].lower()
    assert re.search(r"from [0-9]{2}\.[0-9]{3}\.[0-9]\.[0-9]{2}$", got[0]) and "10.200.3.44" not in got[0]
    a, b = re.fullmatch(r"Call \+1 (\([0-9]{3}\) [0-9]{3}-[0-9]{4}) or ([0-9]{3}-[0-9]{3}-[0-9]{4})", got[1]).groups()
    assert re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) != "2225550100"
    cards = re.fullmatch(r"Card (4[0-9]{3}(?: [0-9]{4}){3}) or (4[0-9]{15})", got[2]).groups()
    assert [luhn(c) for c in cards] == [0, 1] and re.fullmatch(r"SSN [0-9]{3}-[0-9]{2}-[0-9]{4}", got[3]) and got[3] != rows[3]
    names = re.fullmatch(r"Mrs\. ([A-Z][a-z]+na) ([A-Z][a-z]+) and Mr\. ([A-Z][a-z]+), госпожа ([А-Я][а-я]+на) ([А-Я][а-я]+)", got[4]).groups()
    assert names[1] == names[2] != "Miller"
    assert got[5:] == rows[5:]


def test_no_name_or_number_is_left(documents):
    rows = ["Dr. Miller came", "Call +49 30 1234567 or +49301234567 or 5551234567.", "Card 3782 822463 10005 or 378282246310005",
            "Mrs. Anna Miller called. Miller said so, and Anna's mail is a@b.example. Millers and Annabel stay.", "Prof. Dr. Anna O'Neill-Lee met Herr Dr. Braun; O'Neill-Lee left Braun's house"]
    got = replaced(documents(rows))
    name = re.fullmatch(r"Dr\. ([A-Z][a-z]+) came", got[0]).group(1)
    phones = re.fullmatch(r"Call \+49 ([0-9]{2} [0-9]{7}) or \+[0-9]{11} or ([0-9]{10})\.", got[1]).groups()
    assert name != "Miller" and phones[0] != "30 1234567" and phones[1] != "5551234567" and "301234567" not in got[1]
    a, b = re.fullmatch(r"Card (3[0-9]{3} [0-9]{6} [0-9]{5}) or (3[0-9]{14})", got[2]).groups()
    assert a.replace(" ", "") == b != "378282246310005" and luhn(b) == 0
    given, family, family2, given2 = re.fullmatch(r"Mrs\. ([A-Z][a-z]+na) ([A-Z][a-z]+) called\. (\w+) said so, and (\w+)'s mail is \S+@example\.[a-z]+\. Millers and Annabel stay\.", got[3]).groups()
    assert (given, family) == (given2, family2) and family == name
    given, one, two, three, four = re.fullmatch(r"Prof\. Dr\. (\w+) (\w+) met Herr Dr\. (\w+); (\w+) left (\w+)'s house", got[4]).groups()
    assert one == three and two == four and not {"Anna", "Braun"} & {given, two}


def test_clean_texts_stay(documents, prose):
    rows = ["Version 2.0 of 2019-01-01, 12345 words, a1b2c3, 1700000000 seconds, +12 34 56, 3.14159265358", "A doctor came. The Miller sang, and Will will.", prose(500), "id 98765432101, 0x5551234567, 5551234567.25"]
    assert replaced(documents(rows)) == rows


def test_distinct_entities_stay_distinct(spark):
    """So many short addresses that hashes must collide, and surrogates that could be other entities."""
    entities = [("email", f"{a}{b}@x.example") for a in "abcdefghijklmnopqrstuvwxyz" for b in "0123456789"]
    entities += [("ip", f"1.2.3.{i}") for i in range(10)] + [("latin_family", f"Name{i}") for i in range(500)]
    table = surrogates.surrogate_table(spark.createDataFrame(entities, "kind string, entity string"), "k").collect()
    assert len(table) == len(entities) == len({(r.kind, r.surrogate) for r in table})
    assert not {(r.kind, r.surrogate) for r in table} & set(entities)


def test_odd_tables(spark, documents, prose):
    assert replaced(documents([]).where("false")) == []
    long = "x" * 200_000 + " " + prose(20_000) + " a@b.example"
    odd = spark.createDataFrame([(None, "a@b.example", 1, "v"), (3, "a@b.example", 1, "v"), (3, long, 1, "v")], "doc_id long, text string, n_replaced int, value string")
    got = surrogates.replace_personal_data(odd, "k").collect()
    assert {r.n_replaced for r in got} == {1} and len({r.text[-14:].split(" ")[-1] for r in got}) == 1 and len(got) == 3
