from difflib import SequenceMatcher

from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents, words

from tessera.llm import license_scan

MIT = license_scan.TEMPLATES["MIT"]


def test_alignment_covers_what_a_plain_diff_does():
    import random
    rng = random.Random(1)
    for _ in range(300):
        template = [rng.randrange(12) for _ in range(rng.randint(1, 30))]
        text = [w for w in template if rng.random() < 0.9] + [rng.randrange(12)]
        found = license_scan.align(template, text)
        assert all(template[i] == text[j] for i, j in found)
        assert all(a < c and b < d for (a, b), (c, d) in zip(found, found[1:], strict=False))
    plain = SequenceMatcher(None, MIT.split(), MIT.split()[5:], autojunk=False)
    assert len(license_scan.align(MIT.split(), MIT.split()[5:])) == sum(b.size for b in plain.get_matching_blocks())


def test_finds_every_license(spark):
    changed = MIT.replace("free of charge", "at no cost").replace("publish,", "").upper()
    rows = [(100, f"{words(1, 500)} {MIT} {words(2, 500)}"), (101, changed), (102, " ".join(MIT.split()[:30])),
            (103, f"The license.\nReleased under the MIT License. {words(3, 50)} Licensed under the Apache License, Version 2.0. "
                  "Released under the MIT License."),
            (104, "Licensed under CC BY-NC 4.0."), (105, "Licensed under CC BY 4.0."), (106, "released to the public under the sun")]
    docs = documents(spark, rows + ODD).withColumn("license", F.lit(1))
    found = [tuple(r) for r in license_scan.scan_licenses(docs).orderBy("doc_id", "first_word").collect()]
    assert [(i, name) for i, name, *_ in found] == [
        (100, "MIT"), (101, "MIT"), (103, "MIT notice"), (103, "Apache-2.0 notice"), (103, "MIT notice"),
        (104, "CC-BY-NC-4.0 notice"), (105, "CC-BY-4.0 notice")]
    assert found[0][2] == 1.0 and found[0][3] == 500 and 0.9 < found[1][2] < 1
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def found_in(spark, *texts):
    found = license_scan.scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    return [sorted(r.license for r in found if r.doc_id == i) for i in range(len(texts))]


def test_tells_common_licenses_apart(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    full = license_scan.full_texts()
    assert found_in(
        spark, header, header.replace("version 3", "version 2"), header.replace("General", "Affero General"),
        "This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY 3.0.",
        "Released under the BSD License.") == [
            ["GPL-3.0 header"], ["GPL-2.0 header"], ["AGPL-3.0 header"], ["GPL-2.0 notice"], ["CC-BY-3.0 notice"], []]
    assert found_in(spark, *full.values()) == [[name] for name in full]


def test_words_between_do_not_hide_a_license(spark):
    sentences = ["Licensed under the terms of the Apache License, Version 2.0", "Released under the terms of the MIT License"]
    half = len(MIT) // 2
    long = f"{MIT[:half]} {words(4, 900)} {MIT[half:]}"
    assert found_in(spark, *sentences, long, f"{MIT} {MIT}\n{MIT}", f"released {words(5, 400)} the MIT License") == [
        ["Apache-2.0 notice"], ["MIT notice"], ["MIT"], ["MIT"] * 3, []]


def test_search_equals_alignment_of_every_stretch(spark):
    """A notice is found if, and only if, some stretch that is dense enough aligns with it."""
    import random
    rng = random.Random(3)
    template, least = "alpha beta gamma delta epsilon zeta", 5
    texts = [" ".join(rng.choice([*template.split(), *["other"] * 8]) if rng.random() < 0.8 else template for _ in range(rng.randint(3, 60)))
             if i % 3 else " ".join(w + " x" * rng.randint(0, 14) for w in template.split()) for i in range(90)]

    def plain(text):
        found = text.split()
        return any(len(license_scan.align(template.split(), found[a:b])) >= least
                   for a in range(len(found)) for b in range(a + least, min(len(found), a + license_scan.DENSITY * 6) + 1))

    found = license_scan.scan_licenses(documents(spark, list(enumerate(texts))), {"greek": template})
    assert {r.doc_id for r in found.collect()} == {i for i, t in enumerate(texts) if plain(t)}
