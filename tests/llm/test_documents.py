"""Operators on documents. All addresses, numbers, secrets and insults are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolstar.llm import decontamination, languages, licenses, pii, secrets, simhash, toxicity
from schoolstar.llm.tables import smallest_linked

DOCS = "doc_id long, text string, seed string, n int, id long"


def documents(spark, texts):
    """Rows with ids from 1 and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 5) for i, t in enumerate(texts, 1)], DOCS)


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklm") for _ in range(5)) for _ in range(n))


ODD = [None, "", " \n ", "é", "a", words(1, 30_000)]


def test_pii_spans_and_masking(spark):
    text = "Mail x.y@mail.example.org or 10.0.0.256, 10.0.0.1, +1 (614) 555-8001, 4111 1111 1111 1111."
    docs = documents(spark, [text, text, *ODD])
    rows = {r.doc_id: r for r in pii.pii_report(docs).collect()}
    assert len(rows) == 8
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    assert rows[1].spans == rows[2].spans and rows[1].spans.startswith("email:5:25,ip:41:49,")
    assert all(rows[i].spans == "" for i in range(3, 9))
    masked = pii.mask_pii(docs)
    assert masked.columns == docs.columns
    assert masked.where("doc_id = 1").first().text == "Mail <email> or 10.0.0.256, <ip>, <phone>, <card>."
    assert pii.pii_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a@b.c@d.e", "a@b@c.d.e.", "@x.y", "a@-.-", "%@1.2 q@r", "x" * 50_000 + "@"])
def test_email_search_equals_plain_pattern(text):
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text) if len(text) < 100 else ()
    assert list(pii.emails(text)) == [m.span() for m in plain]


@pytest.mark.parametrize("unit", ["!@a.b ", "10.0.0.1 +1 614 555 8001, ", "x@", "a.b-c"])
def test_long_texts_take_time_in_proportion(unit):
    def seconds(size):
        text = (unit * (size // len(unit) + 1))[:size]
        started = time.process_time()
        pii.pii_spans(text, set())
        return time.process_time() - started

    assert min(seconds(400_000) for _ in range(3)) < 6 * min(seconds(100_000) for _ in range(3)) + 0.05


def test_votes_separate_likely_from_unlikely():
    likely, unlikely = (1, 1, 1, 1, 1), (1, -1, 0, -1, 1)
    accepted = pii.fit({likely: 50, unlikely: 70})
    assert likely in accepted and unlikely not in accepted
    assert pii.fit({}) == set()


def test_secrets(spark):
    key = "AKIA" + "ABCDEFGH2345"
    texts = [f'api_key = "abcd1234efgh" and {key}', "Secret: short", "0123456789abcdef" * 2, "\x01 token=abcdefgh", *ODD]
    rows = {r.doc_id: r for r in secrets.secrets_report(documents(spark, texts)).collect()}
    assert rows[1].spans == "assign:0:23,access:29:45"
    assert (rows[2].spans, rows[3].spans, rows[4].spans) == ("", "hex:0:32", "assign:2:16")
    assert all(rows[i].spans == "" for i in range(5, 11))


def test_random_tokens_without_digits_are_found(spark):
    # The token is made up for the test.
    token = "kJxdQKdmZqWzXvbLpTaHqRrtYyNcsGhUeFoVwMiP"
    rows = {r.doc_id: r.spans for r in secrets.secrets_report(documents(spark, [f"see {token} here", "incomprehensibilities-and-misunderstandings", "=" * 60])).collect()}
    assert rows == {1: f"random:4:{4 + len(token)}", 2: "", 3: ""}


def test_random_tokens_score_below_writing(spark):
    tokens = ["kJ8d3KdmQ9zXv2Lp0aWq7RtYbN5sGh", "chapter1introduction2conclusion"]
    frame = spark.createDataFrame([(t,) for t in tokens], "token string").select(secrets.writing_score(F.col("token")))
    random_token, writing = (r[0] for r in frame.collect())
    assert random_token < -4 < writing


def test_simhash_groups_equal_brute_force(spark):
    base = [words(i, 400) for i in range(12)]
    texts = base + [t + " one more" for t in base] + base[:3] * 20 + ODD
    rows = simhash.simhash_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = np.array([simhash.fingerprint(t) for t in texts])
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 3
    assert [r.component_id for r in rows] == smallest_linked(near, np.arange(1, len(texts) + 1)).tolist()
    assert rows[-6].fingerprint == "0" * 16
    kept = simhash.drop_near_copies(documents(spark, texts))
    assert kept.count() == len({r.component_id for r in rows})


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = words(1, 60), words(2, 60), words(3, 60)
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (None, c), (None, c), (None, words(4, 60)), (5, None), (5, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, fp string")
    kept = sorted(map(tuple, simhash.drop_near_copies(docs).collect()), key=str)
    assert kept == sorted({(*rows[i], "x") for i in (0, 4, 5, 7, 8)}, key=str)


@pytest.mark.parametrize("distance", [3, 5])
def test_close_fingerprints_are_found_at_any_threshold(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(63) for _ in range(150)}
    for p in list(prints)[:60]:
        for bit in draw.sample(range(63), distance):
            p ^= 1 << bit
        prints.add(p)
    prints = sorted(prints)
    frame = spark.createDataFrame(list(enumerate(prints)), "id long, fp long")
    found = {(r.id, r.root) for r in simhash.near_prints(frame, distance).collect()}
    near = np.bitwise_count(np.array(prints)[:, None] ^ np.array(prints)[None, :]) <= distance
    assert {i for i, _ in found} == set(np.flatnonzero(near.sum(axis=1) > 1).tolist())


def test_benchmark_passages(spark):
    item = words("q", 30)
    changed = item.split()
    changed[4] = changed[17] = "other"
    half = " ".join(item.split()[:10])
    texts = [f"{words(2, 50)} {item} {words(3, 9)}", " ".join(changed).upper(), half, words(4, 80), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id, r.matched_words) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 7, 30), (2, 7, 28)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 2
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_removed_by_row(spark):
    item = words("leak", 40)
    rows = [(None, f"{words(1, 20)} {item}"), (None, words(2, 50)), (3, f"{item} {words(3, 5)}"), (3, words(4, 50)), (4, None), (5, item), (6, item)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, text_key string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = [tuple(r) for r in decontamination.drop_contaminated(docs, benchmark).collect()]
    assert sorted(kept, key=str) == sorted([(*rows[i], "x") for i in (1, 3, 4)], key=str)
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.matched_words) for r in found} == {(None, 40), (3, 40), (5, 40), (6, 40)}


def test_parts_of_benchmark_passages(spark):
    long, short = words("long", 200).split(), words("short", 59).split()
    edited = long[20:50] + ["other"] * 8 + long[58:88]
    parts = [long[48:124], short[:40], short[-40:], edited, long[150:180], short[:30]]
    texts = [f"{words(i, 60)} {' '.join(part)} {words(-i, 60)}" for i, part in enumerate(parts, 1)]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.matched_words, r.word_position) for r in found] == [(1, 1, 76, 60), (2, 2, 40, 60), (3, 2, 40, 60), (4, 1, 60, 60)]
    assert [r.similarity for r in found] == [1, 1, 1, 60 / 68]


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1.0])
def test_longest_part_equals_brute_force(spark, similarity):
    draw = random.Random(5)
    rows = [[draw.random() < share for _ in range(draw.randrange(30))] for share in (0.1, 0.5, 0.7, 0.9, 1.0) for _ in range(20)]
    frame = spark.createDataFrame(list(enumerate(rows)), "id int, equal array<boolean>")
    for r in decontamination.longest_part(frame, similarity).collect():
        spans = [r.equal[a:b] for a in range(len(r.equal)) for b in range(a + 1, len(r.equal) + 1)]
        assert r.part.matched == max((sum(s) for s in spans if sum(s) / len(s) >= similarity), default=0)
        assert sum(r.equal[r.part.begin : r.part.end]) == r.part.matched


def test_languages_and_mixtures(spark):
    samples = {"xx": "the cat and the dog went there with them ", "yy": "der hund und die katze gingen zusammen dorthin "}
    rows = [(i, text * 20, lang) for i in range(4) for lang, text in samples.items()]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [samples["xx"] * 5, samples["xx"] * 30 + samples["yy"] * 20, None, "123 !", ""]
    found = languages.identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["xx", "xx", "und", "und", "und"]
    assert set(found[1].mixture) == {"xx", "yy"} and 0.4 < found[1].score < 0.7


def test_toxicity_learns_held_out_insults(spark):
    insults = ["blorgface", "zindwit", "quagnut"]
    def text(i, toxic):
        body = words(i, 60).split()
        return " ".join([*body[:30], *([insults[i // 3 % 3]] if toxic else []), *body[30:]])
    training = [(i, text(i, i % 3 == 0 or i % 7 == 0), int(i % 3 == 0 or i % 7 == 0)) for i in range(150)]
    model = toxicity.learn_toxicity(spark.createDataFrame(training, "doc_id long, text string, toxic int"))
    held = documents(spark, [text(1000 + i, i % 2 == 0) for i in range(40)] + [None, ""])
    scores = [r.score for r in toxicity.score_toxicity(held, model).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == (i % 2 == 0) for i, s in enumerate(scores[:40])]) >= 0.9
    assert scores[40] == scores[41] < 0.3
    assert toxicity.drop_toxic(held, model).columns == held.columns


def test_network_gradients():
    network, rng = toxicity.Network(1), np.random.default_rng(2)
    x, y = rng.normal(size=(5, 3, 2)), np.array([1.0, 0.0, 1.0])

    def loss():
        return -np.mean(y * np.log(network.forward(x)) + (1 - y) * np.log(1 - network.forward(x)))

    for name, gradient in network.gradients(x, y).items():
        values = network.p[name].reshape(-1)
        before, step = values[0], 1e-5
        values[0] = before + step
        above = loss()
        values[0] = before - step
        assert abs((above - loss()) / (2 * step) - gradient.reshape(-1)[0]) < 1e-6
        values[0] = before


def test_licenses():
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more."
    assert licenses.licenses_of(f"Hello.\nLicensed under CC BY-NC 4.0.\n{mit}") == ["CC-BY-NC-4.0", "MIT"]
    assert licenses.licenses_of("Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert licenses.licenses_of("I lost my driving license yesterday.") == licenses.licenses_of(None) == []


MIT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""


BSD_4 = BSD_2 + """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by the organization.

4. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software.
"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute it.
"""


@pytest.mark.parametrize(("text", "license_ids"), [
    (BSD_4, ["BSD-4-Clause"]), (LGPL, ["LGPL-2.1"]), (LGPL.replace("2.1", "3"), ["LGPL-3.0"]),
    (GPL.replace("GNU General", "GNU Affero General"), ["AGPL-3.0"]), (MPL, ["MPL-2.0"]), (ISC, ["ISC"]), (BOOST, ["BSL-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("# SPDX-License-Identifier: MIT\nimport apache_2\n", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) */\n", ["GPL-2.0", "BSD-3-Clause"]),
    ("// SPDX-License-Identifier: LGPL-2.1-only\n// SPDX-License-Identifier: ISC", ["LGPL-2.1", "ISC"]),
    ("Released under the GPLv3.", ["GPL-3.0"]), ("Licensed under the Apache 2.0 license.", ["Apache-2.0"]),
    ("It is distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]), ("Released under MIT.", ["MIT"]),
    ("Available under the GNU AGPL v3.0, not released under the MPL 2.0.", ["AGPL-3.0"]),
    ("The talks were available under the MIT dome, and software sold 3 copies.", []),
])
def test_common_licenses(text, license_ids):
    assert licenses.licenses_of(text) == license_ids
    assert licenses.licenses_of(f"Some words before.\n\n{text}\n\nSome words after.") == license_ids


@pytest.mark.parametrize(("text", "license_id"), [
    (MIT, "MIT"), (BSD_2 + DISCLAIMER, "BSD-2-Clause"), (BSD_3 + DISCLAIMER, "BSD-3-Clause"), (APACHE, "Apache-2.0"), (GPL, "GPL-3.0"),
    (GPL.replace("version 3", "version 2"), "GPL-2.0"),
    ("This project is licensed under the MIT License.", "MIT"),
    ("This file is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
])
def test_licence_texts_as_they_are_published(text, license_id):
    assert licenses.licenses_of(text) == [license_id]
    as_comment = "".join(f" * {line}\n" for line in text.splitlines())
    assert licenses.licenses_of(f"Some code\n/*\n{as_comment} */\nmore code") == [license_id]


def test_denied_licences_are_not_named():
    assert licenses.licenses_of("This file is not licensed under the MIT License.") == []
