"""Personal data: plain patterns against simple regular expressions, and disguises.

All identifiers here are made up for the tests.
"""

import random
import re

from tastemap.llm.personal_data import masked, personal_spans, plain_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def shown(text, kind):
    return [text[a:b] for a, b in personal_spans(text)[1][kind]]


def test_plain_spans_equal_simple_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a.b@-1 2é+") for _ in range(rng.randint(0, 60)))
        found = plain_spans(text)
        assert found["email"] == [m.span() for m in re.finditer(EMAIL, text)]
        assert found["ip"] == [m.span() for m in re.finditer(IP, text)
                               if all(int(x) <= 255 for x in m.group().split("."))]


def test_numbers_are_checked():
    assert shown("card 4111 1111 1111 1111, no card 4111 1111 1111 1112", "card") == ["4111 1111 1111 1111"]
    assert shown("call +1 (555) 010-9999 or +12 34", "phone") == ["+1 (555) 010-9999"]
    assert shown("1.2.3.4 and 1.2.3.256", "ip") == ["1.2.3.4"]


def test_disguises_map_back_to_the_source():
    text = "écrivez: jane.doe [at] mail (dot) example (dot) com, merci"
    assert shown(text, "email") == ["jane.doe [at] mail (dot) example (dot) com"]
    assert shown("ask joe at example dot com today", "email") == ["joe at example dot com"]
    assert shown("jоe＠example．com", "email") == ["jоe＠example．com"]
    assert shown("dial plus one five five five zero one zero nine nine nine now", "phone") == [
        "plus one five five five zero one zero nine nine nine"]


def test_mixed_disguises_are_found_whole():
    assert shown("host 192 dot 168 dot 1 dot 5 is up", "ip") == ["192 dot 168 dot 1 dot 5"]
    assert shown("see part five 192 dot 168 dot one (dot) 5", "ip") == ["192 dot 168 dot one (dot) 5"]
    assert shown("one nine two dot one six eight dot one dot five", "ip") == [
        "one nine two dot one six eight dot one dot five"]
    assert shown("ring plus four nine 151 2345678 now", "phone") == ["plus four nine 151 2345678"]
    assert shown("ring plus 49 151 two three four 5678 now", "phone") == ["plus 49 151 two three four 5678"]
    assert shown("card 4111 one one one one 1111 1111", "card") == ["4111 one one one one 1111 1111"]
    assert masked("write john dot doe at example dot com") == "write <email>"


def test_prose_is_left_alone():
    text = "We met at noon. One or two dots at home; one two three. The dot at the end"
    assert not any(personal_spans(text)[1].values())
    assert masked("Please look at polka dot dresses today") == "Please look at polka dot dresses today"
    assert masked("ask jo at shop dot example dot org today") == "ask <email> today"


def test_masking_and_empty_texts():
    assert masked("a@b.co and 1.2.3.4.") == "<email> and <ip>."
    assert masked(None) is None and masked("") == ""
    assert not any(personal_spans(None)[0].values())


def test_long_runs_take_linear_time():
    assert plain_spans("a" * 2_000_000 + "@b.c")["email"] == [(0, 2_000_004)]
    assert plain_spans("1" * 2_000_000)["ip"] == []
