"""Personal data against plain regular expressions. All numbers and addresses are made up for the test."""

import hashlib
import re

from quarry.llm.pii import find_personal_data
from tests.llm.samples import documents, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_and_additions(spark):
    card, phone = "4111 1111 1111 1111", "+1 (202) 555-0143"
    texts = [f"é🎉 {sentence(i, 5)} {card}, {phone} or a.b{i}@mail.example.com" for i in range(60)]
    texts += [f"{i}{i}12345678 order 1234-5678-{i} 10.0.0.{i * 9} 1.2.3.4.5" for i in range(60)]
    texts += [f"{sentence(3, 4)} {phone} {card} end", "a@b.c_x@y.z a@b@c.d a@.b x@y", "0000.1.2.3 256.1.1.1", "+" * 50 + "1" * 30]
    docs = documents(spark, texts)
    added = 0
    by_id = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in find_personal_data(docs).collect():
        text = by_id[r.doc_id]
        wanted = [
            (kind, m.start(), m.end())
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text)
            if passes(kind, m[0])
        ]
        listed = [f"{k}:{a}:{b}" for k, a, b in wanted]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in wanted) for kind in PATTERNS]
        assert set(listed) <= set(r.spans.split(",")) | {""}
        added += len(set(r.spans.split(",")) - set(listed) - {""})
    assert added <= 10
    assert find_personal_data(docs.limit(0)).count() == 0


def test_common_spans_that_no_strict_pattern_finds_are_added(spark):
    mails = [f"ann{i}(at)mail(dot)org" for i in range(80)]
    phones = [f"(202) 555-{1000 + i}" for i in range(80)]
    texts = [f"{sentence(i, 5)} {mail} or tel {phone} end" for i, (mail, phone) in enumerate(zip(mails, phones))]
    texts += [f"{sentence(i, 5)} order 123 456 {1000 + i} end" for i in range(80)]
    spans = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts, odd=False)).collect()}
    for i, (mail, phone) in enumerate(zip(mails, phones)):
        places = [(kind, texts[i].index(value), len(value)) for kind, value in (("email", mail), ("phone", phone))]
        assert spans[i] == ",".join(f"{kind}:{start}:{start + size}" for kind, start, size in places)
    assert not any(spans[i] for i in range(80, 160))
