"""Licence look-ups and surrogates over made-up rows; every address, number, name and key here is invented."""

from __future__ import annotations

import re

from adrecon.llm.licences import KNOWN_LICENCES, scan_licences, whole_licences
from adrecon.llm.private_data import replace_private_data


def test_licences_in_any_case_and_punctuation(spark):
    mit = next(t for n, t in KNOWN_LICENCES if n == "MIT")
    rows = [(1, "Copyright (c) 2019 Someone\n\n" + mit.upper().replace(",", " ,")), (2, "Prose.\nreleased!! under the MIT licence\nmore"),
            (2, "Released under the MIT License."), (3, "no licence here"), (4, None), (5, ""), (None, "Licensed under CC BY-NC 4.0."),
            (6, "word " * 60_000), (7, "Licensed under the Apache License, Version 2.0. But not this text.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, licence string")
    found = {(r["doc_id"], r["licence"], r["whole_text"], r["lines"]) for r in scan_licences(docs).collect()}
    assert found == {(1, "MIT", True, 0), (2, "MIT", True, 2), (None, "CC-BY-NC-4.0", True, 1)}
    assert scan_licences(docs.limit(0)).count() == 0


def test_whole_licences_in_usual_variants(spark):
    text = {name: text for name, text in reversed(whole_licences())}
    bsd = "Copyright (c) 2011, Some Firm Inc.\nAll rights reserved.\n\n" + text["BSD-3-Clause"]
    bsd = bsd.replace("of the copyright holder nor", "of Some Firm Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME FIRM ''")
    apache, gpl = text["Apache-2.0"], text["GPL-2.0"]
    copies = [("Apache-2.0", apache), ("Apache-2.0", apache[:apache.index("END OF TERMS")]),
              ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some Firm")), ("BSD-3-Clause", bsd),
              ("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
              ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
              *[(name, " ".join(text[name].split(" "))) for name in ("BSD-2-Clause", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "MIT", "ISC")]]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate([*copies, ("", apache[:5000])])], "doc_id long, text string")
    found = {(r["doc_id"], r["licence"]) for r in scan_licences(docs).where("whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(copies)}
    notices = ["Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: LGPL-2.1-or-later", "Released under the BSD 2-Clause License"]
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {(r["doc_id"], r["licence"]) for r in scan_licences(docs).collect()} == {(0, "MPL-2.0"), (1, "LGPL-2.1"), (2, "BSD-2-Clause")}


def test_surrogates(spark):
    mail, ip, card, phone = "jo.doe7@mail.example.com", "10.20.30.40", "4111222233334444", "+1 (017) 555-7713"
    secret = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
    text = f"Write to {mail} or {mail}, from {ip}; card {card}, call {phone}. token = \"{secret}\" Mrs. Jane Roe met Mr Roe. Г-н X"
    rows = [(1, text), (2, f"{mail}"), (2, "nothing 12.5 here"), (None, None), (3, ""), (4, f"{'L' * 200_000} {ip}"),
            (5, "г-жа Анна Петрова")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, found int")
    result = replace_private_data(docs, "a key").collect()
    assert len(result) == len(rows)
    one = next(r for r in result if r["doc_id"] == 1)
    assert one["replaced"] == 8
    for entity in (mail, ip, card, phone, secret, "Jane Roe"):
        assert entity not in one["text"]
    shape = re.fullmatch(r'Write to (\S+@\S+\.com) or (\S+), from (\d+(?:\.\d+){3}); card (\d{16}), call \+1 \(\d{3}\) \d{3}-\d{4}\. '
                         r'token = "[0-9a-f]{40}" Mrs\. \w+ \w+ met Mr \w+\. Г-н X', one["text"])
    assert shape and shape[1] == shape[2] and len(shape[1]) == len(mail)
    assert shape[1] in [r["text"] for r in result if r["doc_id"] == 2]
    assert next(r for r in result if r["doc_id"] == 4)["text"].endswith(" " + shape[3])
    assert re.fullmatch(r"г-жа [А-я]+ [А-я]+", next(r for r in result if r["doc_id"] == 5)["text"])
    assert [(r["text"], r["replaced"]) for r in result if r["doc_id"] in (None, 3)] in ([(None, 0), ("", 0)], [("", 0), (None, 0)])


def test_different_entities_stay_different(spark):
    # Two-digit octets leave few addresses free, so that first attempts do clash.
    rows = [(i, f"host 1.2.{i // 200}.{i % 200} and a{i % 10}@b.io, x{i % 7}@b.io") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in replace_private_data(docs, "k").collect()}
    mails = {}
    for i, text in found.items():
        for old, new in zip(re.findall(r"\S+@b\.io", rows[i][1]), re.findall(r"\S+@\S\.io", text), strict=True):
            assert mails.setdefault(old.rstrip(","), new.rstrip(",")) == new.rstrip(",")
    assert len(set(mails.values())) == len(mails) == 17 and not set(mails) & set(mails.values())
    assert len({re.findall(r"\d+\.\d+\.\d+\.\d+", t)[0] for t in found.values()}) == 2000


def test_crowded_formats_and_family_names(spark):
    # There are only 676 addresses of this form and all are taken, so surrogates must grow.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"{a}@{b}.io") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    people = [f"Mr {first} Roe" for first in ("Jim", "Tom", "Sam", "Ned", "Ian", "Bob", "Ben", "Max", "Tim", "Rob", "Jon", "Ray", "Guy", "Roy")]
    rows += [(1000 + i, name) for i, name in enumerate([*people, "Mr Roe"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in replace_private_data(docs, "k").collect()}
    assert len(set(found.values())) == len(rows) and not set(found.values()) & {t for _, t in rows}
    assert len({found[i].split()[-1] for i in range(1000, 1015)}) == 1


def test_whole_names_and_later_mentions(spark):
    names = ["Mr McDonald", "Mrs Jane Smith-Jones", "Mr John Paul Miller", "Dr O'Brien", "Prof. Dr. Eva Stone", "Miss Ada van der Berg",
             "Monsieur Jean-Luc Petit", "Madame D'Arcy", "Mr J. R. Hill"]
    rows = [(i, f"Today {name} came.") for i, name in enumerate(names)]
    rows += [(20, "Mr John Paul Miller met Mrs Roe. John Miller's dog bit Roe; Miller paid. Millers and millers stay. John Paul Miller left."),
             (21, "Miller has no title here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in replace_private_data(docs, "k").collect()}
    for i, name in enumerate(names):
        assert re.fullmatch(r"Today (?:(?:Mr|Mrs|Dr|Prof\.|Dr\.|Miss|Monsieur|Madame) )+(?:[\w-]+ )?\w+ came\.", found[i]["text"])
        assert not any(len(w) > 3 and w in found[i]["text"] for w in re.split(r"[ '-]", name)[1:])
    text = re.fullmatch(r"Mr (\w+) (\w+) met Mrs (\w+)\. (\w+) (\w+)'s dog bit (\w+); (\w+) paid\. Millers and millers stay\. (\w+) (\w+) left\.",
                        found[20]["text"])
    assert text and text[1] == text[4] == text[8] != "John" and text[2] == text[5] == text[7] == text[9] != "Miller" and text[3] == text[6] != "Roe"
    assert found[20]["replaced"] == 7 and found[21]["text"] == rows[-1][1]


def test_endless_entities(spark):
    """Made-up texts in which one entity, or what looks like one, goes on and on."""
    texts = ["Mr " + "Abel Cain " * 10_000 + "left", "Mr " * 20_000 + "Abel", "Mr " + "A. " * 20_000 + "Abel", "a@" + "b." * 20_000 + "io",
             "Mr " + "van " * 20_000 + "x", "mail a@b.example.com. Bye"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in replace_private_data(docs, "k").collect()}
    assert not re.search("Abel|Cain", found[0] + found[2]) and found[0].endswith(" left") and "Abel" not in found[1]
    assert found[4] == texts[4] and re.fullmatch(r"mail \w@\w\.\w{7}\.com\. Bye", found[5])


def test_surrogate_numbers_have_valid_check_digits(spark):
    """Made-up card and account numbers."""
    rows = [(i, f"{4 + i % 2}{i:03d} 1111 2222 {3000 + i}") for i in range(100)] + [(200 + i, f"GB82 WEST 1234 5698 {i:04d} 32") for i in range(100)]
    found = {r["doc_id"]: r["text"] for r in replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert len(set(found.values())) == 200
    for i, text in rows:
        new = found[i]
        assert new != text and len(new) == len(text)
        if i < 200:
            digits = [int(c) for c in reversed(new.replace(" ", ""))]
            assert new[0] == text[0] and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        else:
            compact = new.replace(" ", "")
            assert new.startswith("GB") and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
