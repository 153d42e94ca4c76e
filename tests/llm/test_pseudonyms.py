"""Pseudonyms of made-up dates, addresses and phone numbers, whatever their format."""

from datetime import date, timedelta

import pytest

from nestsync.llm import pseudonyms

KEY = b"test"


def test_a_day_has_one_pseudonym_in_all_formats():
    taken = set()
    for k in range(3653):
        day = date(1995, 1, 1) + timedelta(k)
        forms = [day.isoformat(), day.strftime("%d/%m/%Y"), day.strftime("%d.%m.%Y"), f"{day.day}/{day.month}/{day.year}"]
        if day.day > 12:
            forms.append(day.strftime("%m/%d/%Y"))
        new = {pseudonyms.read_date(pseudonyms.pseudonym("date", form, KEY)) for form in forms}
        assert len(new) == 1
        taken |= new
    assert len(taken) == 3653


@pytest.mark.parametrize("text, kind", [
    ("born 1980-02-29T00:00:00.", "date"), ("on 31.12.1999.", "date"), ("on 1/2/1999,", "date"), ("call 202.555.0143.", "phone"),
    ("call (202) 555 0143 now", "phone"), ("an иван@почта.рф шлёт", "email"), ("to José.Ñu9@example.org", "email")])
def test_formats_are_found_and_kept(text, kind):
    new, found = pseudonyms.pseudonymise_text(text, KEY)
    assert new != text and found == dict.fromkeys(pseudonyms.KINDS, 0) | {kind: 1}
    assert pseudonyms.pseudonymise_text(f"{text} {text}", KEY)[0] == f"{new} {new}"


@pytest.mark.parametrize("text", ["31.02.1999", "12.31.1999", "version 1.2.2000.3", "13/13/1999", "__@example.org"])
def test_what_is_no_value_stays_and_is_not_counted(text):
    new, found = pseudonyms.pseudonymise_text(text, KEY)
    assert new == text or found["ip"]
    assert new != text or not any(found.values())


def test_letters_stay_in_their_alphabet():
    local = pseudonyms._local_part("ИванПетров.é7", KEY)
    assert [c.isupper() for c in local] == [c.isupper() for c in "ИванПетров.é7"]
    assert all("Ѐ" <= c <= "ӿ" for c in local[:10]) and local[10] == "." and local[12].isdigit()


def test_no_rows(spark):
    assert pseudonyms.pseudonymise(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []
