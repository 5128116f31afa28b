"""Tests for secret detection. All credentials in this file are fake."""

import random
import re
import time

import pytest

from pitchledger.llm.assignments import score_literals
from tests.llm.corpora import documents


def detect_secrets(text):
    return sorted(text[s.start : s.end] for s in score_literals(text) if s.score >= 0.5)


@pytest.mark.parametrize(
    "text",
    [
        'DB_PASSWORD = "made#up-9x"',
        "db_password: str = 'made#up-9x'",
        'settings["apiKey"] = "made#up-9x"',
        'connect(user="someone", passwd="made#up-9x", port=1)',
        "const clientSecret = `made#up-9x`;",
        'signingKey := "made#up-9x"',
        'var authToken string = "made#up-9x"',
        'char passphrase[] = "made#up-9x";',
        '#define ACCESS_KEY "made#up-9x"',
        "$config = ['secret' => 'made#up-9x'];",
        '{"user": "someone-else", "private_key": "made#up-9x"}',
        "db:\n  host: somewhere-1\n  password: made#up-9x\n",
        "export API_TOKEN=made#up-9x",
        "[db]\nspring.datasource.password = made#up-9x ; a remark",
        "<user>someone-else</user><password>made#up-9x</password>",
        '<add key="SmtpPassword" value="made#up-9x"/>',
        "env:\n  - name: DB_PASSWORD\n    value: made#up-9x\n  - name: HOST\n    value: host-12345",
        '[{"name": "API_TOKEN", "value": "made#up-9x"}]',
        "FROM scratch\nENV DB_PASSWORD made#up-9x\nENV HOST somewhere-1",
        "ENV DB_PASSWORD=made#up-9x",
        "define('DB_PASSWORD', 'made#up-9x');",
        'properties.setProperty("db.password", "made#up-9x");',
        'value = os.environ.get("API_TOKEN", "made#up-9x")',
        'builder.setUser("someone-else").setPassword("made#up-9x");',
        "jdbc:mysql://someone:made#up-9x@db.example/shop",
        'DATABASE_URL = "postgres://someone:made#up-9x@db.example/shop"',
        'SETTINGS = """\nhost: somewhere-1\npassword: made#up-9x\n"""',
        "settings: |\n  host=somewhere-1\n  password=made#up-9x\n",
    ],
)
def test_detects_secret_literal_in_each_syntax(text):
    assert detect_secrets(text) == ["made#up-9x"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "made#up-9x"\nb = a\npassword = b', ["made#up-9x"]),
        (
            'a = "made#"\nb = "up-9x"\nother = "harmless"\nself.secret = a + b;',
            ["made#", "up-9x"],
        ),
        (
            'a = "outdated-value"\na = "made#up-9x"\ntoken = a\na = "a later value"',
            ["made#up-9x"],
        ),
        ('A=made#up-9x\nPASSWORD="${A}"', ["made#up-9x"]),
        ("$a = 'made#'; $secret = $a . 'up-9x';", ["made#", "up-9x"]),
        ('secret = "made#"\nsecret += "up-9x"', ["made#", "up-9x"]),
        ('secret = (\n    "made#"\n    "up-9x"\n)', ["made#", "up-9x"]),
        ('String a = "made#up-9x";\nsource.setPassword(a);', ["made#up-9x"]),
        ('a = """made#\nup-9x"""\nprivate_key = a', ["made#\nup-9x"]),
    ],
)
def test_constants_are_propagated(text, expected):
    assert detect_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'PRIVATE_KEY = """made#up\n  key-9x"""\nhost = "somewhere-1"',
        "const privateKey = `made#up\n  key-9x`;",
        "private_key: |\n  made#up\n  key-9x\nhost: somewhere-1",
        "private_key: >-\n  made#up\n  key-9x",
    ],
)
def test_detects_multiline_literals(text):
    assert detect_secrets(text) == ["made#up\n  key-9x"]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "made#up-9x"',
        'password_file = "made#up-9x"',
        'tokenizer = "made#up-9x"',
        'if password == "made#up-9x":',
        'password = os.environ["DATABASE_PASSWORD"]',
        "password = read_password(prompt)",
        "password = another_variable",
        'password = "<your password>"',
        'password = "xxxxxxxxxxxx"',
        'password = "${FROM_ELSEWHERE}"',
        'password = "abc"',
        "The secret: nobody knows what it is.",
        'print("password", "is not long enough")',
        'ask_password("Type it in here")',
        'user.set_password(request.form["password"])',
        "postgres://someone:${FROM_ELSEWHERE}@db.example/shop",
        "postgres://someone:password@db.example/shop",
        "https://db.example:8080/write-to/someone@db.example",
    ],
)
def test_ignores_non_secrets(text):
    assert detect_secrets(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        *("a", "a.", "=", 'a="', "<a>", "a=a+", 'a = a + "x"\n', "a= ", "a=b"),
        *("a:", "setA(", 'a="""\n', " a: |\n", "://a:", "ENV a ", "a=`\n"),
    ],
)
def test_repetitive_text_takes_linear_time(piece):
    start_time = time.process_time()
    detect_secrets(piece * 50_000 + "=")
    assert time.process_time() - start_time < 10


def test_value_entry_is_paired_only_with_name_or_key_entry():
    assert detect_secrets("api_key: made-up-9x-key\nvalue: harmless-12345") == [
        "made-up-9x-key"
    ]
