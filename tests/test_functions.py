from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickstar.functions.agent_families import agent_kind, full_labels
from clickstar.functions.numbers import floor_div, percentage
from clickstar.functions.times import (
    TimeGrid,
    date_key,
    ntz_literal,
    parse_local_time,
    seconds_since,
)
from clickstar.functions.urls import (
    extract_country_code,
    extract_domain,
    query_parameter,
    site_section,
)
from clickstar.functions.user_agents import common_labels
from tests.support import NOON, assert_rows, frame

INPUT_COLUMN = "given"

# Synthetic user agents in the formats that real clients send.
WEBKIT_TOKEN = "AppleWebKit/537.36 (KHTML, like Gecko)"
WINDOWS_UA = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT_TOKEN} Chrome/120.0 Safari/537.36"
ANDROID_PHONE_UA = f"Mozilla/5.0 (Linux; Android 14; CUBOT X30) {WEBKIT_TOKEN} Chrome/120.0 Mobile Safari/537.36"
IPHONE_WEBVIEW_UA = f"Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) {WEBKIT_TOKEN} Mobile/15E148"
IPAD_UA = f"Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) {WEBKIT_TOKEN} Mobile/15E148 Safari/604.1"
UBUNTU_UA = (
    "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0"
)
BOT_UA = "Mozilla/5.0 (compatible; ExampleBot/2.1; +https://bot.example/about)"


def assert_cases(spark, data_type, cases, *exprs):
    """Check `exprs` against cases of an input followed by one expected value per expression."""
    input_df = frame(spark, {INPUT_COLUMN: data_type}, [case[:1] for case in cases])
    aliased_exprs = (expr.alias(f"result_{i}") for i, expr in enumerate(exprs))
    assert_rows(input_df.select(INPUT_COLUMN, *aliased_exprs), cases)


def test_domain_and_country(spark):
    domain = extract_domain(F.col(INPUT_COLUMN))
    cases = [
        ("https://www.shop.co.uk/x", "shop.co.uk", "UK"),
        ("https://WWW.Shop.fr:8443/x", "WWW.Shop.fr:8443", "FR:8443"),
        ("https://u:p@shop.de/", "u:p@shop.de", "DE"),
        ("https://awww.shop.com", "ashop.com", "COM"),
        ("https://wwwww.w.shop.", "www.shop.", ""),
        ("android-app://com.example.mail?a b", "com.example.mail", "MAIL"),
        ("//cdn.shop.com#x", "cdn.shop.com", "COM"),
        ("http://localhost/", "localhost", None),
        ("http://[::1]/", "[::1]", None),
        ("http://[::1/x", None, None),
        (" https://shop.fr", "", None),
        ("shop.fr/x", "", None),
        ("", None, None),
        (None, None, None),
    ]
    assert_cases(spark, "string", cases, domain, extract_country_code(domain))


def test_query_parameter_and_section(spark):
    cases = [
        ("//s/rings/1?a=1&tag=x%20y&tag=z", "x%20y", "rings"),
        ("//s/rings?tag=#tag=no", "", ""),
        ("//s/?mytag=no&TAG=no&x=?tag=no", None, ""),
        ("//s/a/b/#?tag=no", None, "a"),
        (None, None, ""),
    ]
    url = F.col(INPUT_COLUMN)
    assert_cases(spark, "string", cases, query_parameter(url, "tag"), site_section(url))


def test_parse_local_time_is_strict_and_ignores_daylight_saving(spark):
    invalid_inputs = [
        "2024-02-30 01:00:00",
        "2024-1-5 3:04:05",
        "2024-01-05T03:04:05",
        "2024-01-05 24:00:00",
        "2024-01-05 03:04:60",
        "2024-01-05 03:04:05\n",
        "0000-01-01 00:00:00",
        "\u0662024-01-05 03:04:05",
        None,
    ]
    cases = [
        ("2024-02-29 03:04:05", datetime(2024, 2, 29, 3, 4, 5), 2024022903),
        ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30), 2025030902),
        ("9999-12-31 23:59:59", datetime(9999, 12, 31, 23, 59, 59), 9999123123),
        *((text, None, None) for text in invalid_inputs),
    ]
    timestamp = parse_local_time(F.col(INPUT_COLUMN))
    assert_cases(spark, "string", cases, timestamp, date_key(timestamp))


def test_time_grid_floor_and_ceiling_around_start(spark):
    grid = TimeGrid(NOON, NOON + timedelta(days=1))
    epsilon = timedelta(microseconds=1)
    cases = [
        (NOON - epsilon, -1, 0),
        (NOON, 0, 0),
        (NOON + epsilon, 0, 1),
        (None, None, None),
    ]
    timestamp = F.col(INPUT_COLUMN)
    assert_cases(
        spark, "timestamp_ntz", cases, grid.floor(timestamp), grid.ceiling(timestamp)
    )
    with pytest.raises(ValueError, match="not a multiple"):
        grid.steps_in(timedelta(minutes=90))


def test_arithmetic_is_exact_over_full_int64_range(spark):
    max_int64 = 2**63 - 1
    timestamps = [-max_int64 - 1, -1801, -1800, -1, 0, 1799, 2**53 + 1, max_int64]
    cases = [(ts, ts // 1800, min(10 - ts, max_int64)) for ts in timestamps]
    delay = seconds_since(
        F.col(INPUT_COLUMN), ntz_literal(datetime(1970, 1, 1, 0, 0, 10, 999_999))
    )
    assert_cases(spark, "bigint", cases, floor_div(F.col(INPUT_COLUMN), 1800), delay)


def test_percentage_rounds_half_up(spark):
    cases = [(39_995, 40.0), (39_994, 39.99), (1_005, 1.01), (0, 0.0)]
    assert_cases(
        spark, "bigint", cases, percentage(F.col(INPUT_COLUMN), F.lit(100_000))
    )


def test_common_labels(spark):
    cases = [
        (WINDOWS_UA, "Chrome", "Windows", "Desktop"),
        (f"{WINDOWS_UA} Edg/120.0", "Edge", "Windows", "Desktop"),
        (ANDROID_PHONE_UA, "Chrome Mobile", "Android", "Mobile"),
        (ANDROID_PHONE_UA.replace("Mobile ", ""), "Chrome", "Android", "Tablet"),
        (IPAD_UA, "Mobile Safari", "iOS", "Tablet"),
        (UBUNTU_UA, "Firefox", "Linux", "Desktop"),
        (BOT_UA, "Other", "Other", "Desktop"),
        ("", "Other", "Other", "Desktop"),
        (None, "Unknown", "Unknown", "Unknown"),
    ]
    assert_cases(spark, "string", cases, *common_labels(F.col(INPUT_COLUMN)).values())


def test_full_labels(spark):
    cases = [
        (WINDOWS_UA, "Chrome", "Windows", "Desktop", "browser"),
        (
            WINDOWS_UA + " Addon/1" * 5_000 + " OPR/1",
            "Opera",
            "Windows",
            "Desktop",
            "browser",
        ),
        (ANDROID_PHONE_UA, "Chrome Mobile", "Android", "Mobile", "browser"),
        (
            f"{ANDROID_PHONE_UA} EdgA/120.0",
            "Edge Mobile",
            "Android",
            "Mobile",
            "browser",
        ),
        (
            f"{ANDROID_PHONE_UA} OPR/79.0",
            "Opera Mobile",
            "Android",
            "Mobile",
            "browser",
        ),
        (IPAD_UA, "Mobile Safari", "iOS", "Tablet", "browser"),
        (UBUNTU_UA, "Firefox", "Ubuntu", "Desktop", "browser"),
        (
            "Mozilla/4.0 (compatible; MSIE 8.0; Windows NT)",
            "IE",
            "Windows",
            "Desktop",
            "browser",
        ),
        (
            ANDROID_PHONE_UA.replace("X30", "X30; wv"),
            "Chrome Mobile WebView",
            "Android",
            "Mobile",
            "in_app",
        ),
        (IPHONE_WEBVIEW_UA, "Mobile Safari UI/WKWebView", "iOS", "Mobile", "in_app"),
        (
            f"{IPHONE_WEBVIEW_UA} Instagram 300.0",
            "Instagram",
            "iOS",
            "Mobile",
            "in_app",
        ),
        (
            f"{IPHONE_WEBVIEW_UA} [FBAN/FBIOS;FBAV/440.0]",
            "Facebook",
            "iOS",
            "Mobile",
            "in_app",
        ),
        (BOT_UA, "ExampleBot", "Other", "Desktop", "robot"),
        (
            f"{ANDROID_PHONE_UA} (compatible; Googlebot/2.1)",
            "Googlebot",
            "Android",
            "Mobile",
            "robot",
        ),
        (
            "Mozilla/5.0 (compatible; Odd 7 fetcher/1)",
            "Odd 7 fetcher",
            "Other",
            "Desktop",
            "robot",
        ),
        ("facebookexternalhit/1.1", "FacebookBot", "Other", "Desktop", "robot"),
        (
            "Mozilla/5.0; compatible; ChatGPT-User/1.0",
            "ChatGPT-User",
            "Other",
            "Desktop",
            "robot",
        ),
        ("ChatGPT-User/1.0", "ChatGPT-User", "Other", "Desktop", "robot"),
        ("Pingdom.com_bot_version_1.4", "PingdomBot", "Other", "Desktop", "robot"),
        ("price_bot_v2", "price_bot", "Other", "Desktop", "robot"),
        (
            "Shop/7 CFNetwork/1410.0.3 Darwin/22.6.0",
            "CFNetwork",
            "iOS",
            "Mobile",
            "in_app",
        ),
        (
            "Shop/7 CFNetwork/1410 Darwin/22 (x86_64)",
            "CFNetwork",
            "Mac OS X",
            "Desktop",
            "in_app",
        ),
        (
            "Dalvik/2.1.0 (Linux; U; Android 13; SM-S911B)",
            "Dalvik",
            "Android",
            "Mobile",
            "in_app",
        ),
        (
            "Dalvik/2.1.0 (Linux; U; Android 13; SM-X710)",
            "Dalvik",
            "Android",
            "Tablet",
            "in_app",
        ),
        ("curl/8.4.0", "curl", "Other", "Desktop", "tool"),
        ("???", "Other", "Other", "Desktop", "unknown"),
        (None, "Unknown", "Unknown", "Unknown", "unknown"),
    ]
    labels = full_labels(F.col(INPUT_COLUMN))
    assert_cases(
        spark, "string", cases, *labels.values(), agent_kind(labels["browser"])
    )
