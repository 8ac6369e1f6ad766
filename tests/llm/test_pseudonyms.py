"""Pseudonyms keep formats and links. All personal data here is made up for the test."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from aerolake.llm import pseudonyms
from tests.llm.rows import no_documents, odd_documents


def replaced(spark, texts: list[str], key: str = "k") -> list[str]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonyms.pseudonymised(frame, key).orderBy("doc_id").collect()]


def luhn(digits: str) -> int:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def test_formats_survive_and_equal_values_stay_linked(spark):
    values = ["ann.b7@mail.example.com", "203.0.113.77", "2024-02-29", "4111111111111111", "+1 (017) 555-7713", "04dbebab91ab85687d33eeaaf9ac699e"]
    first, second = replaced(spark, [f"Write {v}, please." for v in values]), replaced(spark, [f"({v}) {v}" for v in values])
    new = [a[6:-9] for a in first]
    assert second == [f"({n}) {n}" for n in new]
    assert all(n != v for n, v in zip(new, values))
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com", new[0])
    assert all(0 <= int(o) <= 255 for o in new[1].split("."))
    assert 1900 <= date.fromisoformat(new[2]).year <= 2099
    assert re.fullmatch(r"\d{16}", new[3]) and luhn(new[3]) == 0
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[4])
    assert re.fullmatch(r"[0-9a-f]{32}", new[5])
    assert replaced(spark, values, "another key") != new


def test_different_values_stay_different(spark):
    days = [date.fromordinal(date(2000, 1, 1).toordinal() + i).isoformat() for i in range(2000)]
    assert len(set(replaced(spark, days))) == 2000


def test_ordinary_numbers_are_left(spark):
    texts = ["Version 3.0 of 12 files", "2024-13-45", "1234567", "999.1.2.3", "", "a@b"]
    assert replaced(spark, texts) == texts


def test_numbers_with_a_wrong_check_digit_are_left(spark):
    texts = ["order 4111111111111112", "at 1700000000001 ms", "4111 1111 1111 1112 or 4111 1111 1111 1111"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pseudonyms.pseudonymised(frame, "k").orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:2]] == texts[:2]
    assert rows[2]["text"].startswith(texts[2][:23]) and rows[2]["text"] != texts[2]
    assert [r["personal"] for r in rows] == [0, 0, 1]


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("kind", F.lit("mine"))
    out = pseudonyms.pseudonymised(docs, "k")
    assert out.columns == [*docs.columns, "personal"]
    assert out.drop("personal").exceptAll(docs).count() == 0
    assert pseudonyms.pseudonymised(no_documents(spark), "k").count() == 0


def test_endless_domains_do_no_harm(spark):
    text = "a@" + "b." * 100_000 + "com and c@mail.example.com"
    new = replaced(spark, [text])[0]
    assert len(new) == len(text) and not new.endswith(" c@mail.example.com") and new.endswith("@mail.example.com")


def remainder(account: str) -> int:
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_more_formats_are_found_checked_and_kept(spark):
    values = ["2025550147", "(555) 123-4567", "123-45-6789", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "12/31/1999", "31/12/1999",
              "31.12.1999", "3/4/1985", "2001:db8::1", "3782 822463 10005", "+1 555 010 7788", "+4915112345678"]
    new = [a.strip() for a in replaced(spark, [f" {v} " for v in values])]
    assert all(n != v for n, v in zip(new, values))
    shapes = [r"[2-9]\d\d[2-9]\d{6}", r"\([2-9]\d\d\) [01]\d\d-\d{4}", r"\d{3}-\d\d-\d{4}", r"DE\d{20}", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
              r"\d\d/\d\d/\d{4}", r"(1[3-9]|[23]\d)/\d\d/\d{4}", r"\d\d\.\d\d\.\d{4}", r"\d\d?/\d\d?/\d{4}", r"2001:[a-f]{2}\d::\d", r"\d{4} \d{6} \d{5}",
              r"\+1 \d{3} \d{3} \d{4}", r"\+49\d{11}"]
    assert [n for n, shape in zip(new, shapes) if not re.fullmatch(shape, n)] == []
    assert remainder(new[3]) == remainder(new[4]) == 1 and luhn(new[10].replace(" ", "")) == 0
    month, day, year = new[5].split("/")
    assert new[7] == f"{day}.{month}.{year}" and date(int(year), int(month), int(day))


def test_ids_and_days_are_permuted_one_to_one(spark):
    ids = [f"{a:03}-{g:02}-{n:04}" for a in (1, 665, 667, 899) for g in (1, 99) for n in range(1, 9999, 40)]
    days = [f"{d}/{m:02}/{y}" for y in range(1990, 2000) for m in range(1, 13) for d in range(13, 29)]
    for values in (ids, days):
        new = replaced(spark, values)
        assert len(set(new)) == len(values)
        assert all(n[:3] not in ("000", "666") and n[0] != "9" and "-00-" not in n and not n.endswith("-0000") for n in new)
    assert all(int(n[:2]) > 12 for n in new)


def test_what_only_looks_personal_is_left(spark):
    texts = ["DE88370400440532013000", "31.02.1999", "12.31.1999", "000-12-3456", "666-12-3456", "std::abc", "12:30:45", "1234567890", "pages 10-12-14"]
    assert replaced(spark, texts) == texts


def test_key_is_needed_and_not_in_the_plan(spark):
    frame = spark.createDataFrame([(1, "2024-02-29")], "doc_id long, text string")
    out = pseudonyms.pseudonymised(frame, "hush-hush")
    out.collect()
    assert "hush" not in out._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymised(frame, "")
