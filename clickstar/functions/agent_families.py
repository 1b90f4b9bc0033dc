"""Fine-grained user-agent families: bots, tools, in-app web views, browsers and operating systems.

Family names follow common web analytics conventions. Each rule is a (family, regex) pair. The
first match wins, so specific products are listed before the browser engines
they embed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.functions.user_agents import OTHER, UNKNOWN

Rules = Sequence[tuple[str, str]]

# Bots whose family name is not just a token ending in "bot" or a similar suffix.
_BOTS = (
    ("Googlebot-Image", r"Googlebot-Image"),
    ("Googlebot-News", r"Googlebot-News"),
    ("Googlebot-Video", r"Googlebot-Video"),
    ("AdsBot-Google", r"AdsBot-Google"),
    ("Storebot-Google", r"Storebot-Google"),
    ("Mediapartners-Google", r"Mediapartners-Google"),
    ("Google-InspectionTool", r"Google-InspectionTool"),
    ("GoogleOther", r"GoogleOther"),
    ("GmailImageProxy", r"GoogleImageProxy"),
    ("BingPreview", r"BingPreview"),
    ("Yahoo! Slurp", r"Yahoo! Slurp"),
    ("FacebookBot", r"facebookexternalhit|facebookcatalog|meta-externalagent"),
    ("ia_archiver", r"ia_archiver"),
    ("Yeti", r"\bYeti/"),
    ("Scrapy", r"Scrapy/"),
    ("PingdomBot", r"Pingdom"),
    ("StatusCakeBot", r"StatusCake"),
    ("Site24x7", r"Site24x7"),
    ("DatadogSynthetics", r"Datadog/?Synthetics"),
    ("NewRelicPingerBot", r"NewRelicPinger"),
)
# Other bots identify themselves in a product token, alone or after "compatible;". Phone models
# such as "CUBOT X30" must not match. Assistants that fetch on behalf of a user end in "-User".
_GENERIC_BOT_PATTERN = (
    r"(?:\A|compatible; ?|[ ;(](?=[\w.-]{1,60}/))"
    r"([\w .-]{0,60}?(?:(?i:bot|spider|crawler|fetcher|scraper|indexer|archiver|monitor|checker)"
    r"|-User))(?=[/;)_-]| [\d(]|\z)"
)
_TOOLS = (
    ("HeadlessChrome", r"HeadlessChrome"),
    ("PhantomJS", r"PhantomJS/"),
    ("Lighthouse", r"Chrome-Lighthouse"),
    ("curl", r"\Acurl/"),
    ("Wget", r"\AWget/"),
    ("Python Requests", r"python-requests/"),
    ("Python-urllib", r"Python-urllib/"),
    ("Python aiohttp", r"aiohttp/"),
    ("Go-http-client", r"Go-http-client/"),
    ("okhttp", r"okhttp/"),
    ("Apache-HttpClient", r"Apache-HttpClient/"),
    ("Java", r"\AJava/"),
    ("axios", r"\Aaxios/"),
    ("libwww-perl", r"libwww-perl/"),
    ("PostmanRuntime", r"PostmanRuntime/"),
)
_APPS = (
    ("Facebook Messenger", r"FB(?:AN|_IAB)/(?:Messenger|MESSENGER|Orca)"),
    ("Instagram", r"Instagram[ /]"),
    ("Facebook", r"FBAN/|FBAV/|FB_IAB/"),
    ("Pinterest", r"Pinterest(?:/| for )"),
    ("Snapchat", r"Snapchat"),
    ("TikTok", r"musical_ly|BytedanceWebview|TikTok"),
    ("Twitter", r"Twitter for |TwitterAndroid"),
    ("LinkedIn", r"LinkedInApp"),
    ("WhatsApp", r"WhatsApp/"),
    ("LINE", r"\bLine/"),
    ("WeChat", r"MicroMessenger/"),
    ("KakaoTalk", r"KAKAOTALK"),
    ("Zalo", r"\bZalo"),
    ("Flipboard", r"Flipboard"),
    ("Google", r"\bGSA/"),
    ("Outlook", r"Microsoft Outlook|Outlook-(?:iOS|Android)"),
    ("Thunderbird", r"Thunderbird/"),
    ("Slack Desktop Client", r"Slack(?:_SSB)?/"),
    ("Electron", r"Electron/"),
)
_BRANDED_BROWSERS = (
    ("Edge Mobile", r"Edg(?:A|iOS)/|\A(?=.*Windows Phone).*Edge/"),
    ("Edge", r"Edge?/"),
    ("Opera Mini", r"Opera Mini|OPiOS/"),
    ("Opera Touch", r"\bOPT/"),
    ("Opera Mobile", r"Opera Mobi|\A(?=.*Mobile).*OPR/"),
    ("Opera", r"OPR/|Opera[ /]"),
    ("Samsung Internet", r"SamsungBrowser/"),
    ("UC Browser", r"UC ?Browser|UCWEB"),
    ("Yandex Browser", r"YaBrowser/"),
    ("MiuiBrowser", r"MiuiBrowser/"),
    ("Huawei Browser", r"HuaweiBrowser/"),
    ("HeyTapBrowser", r"HeyTapBrowser/"),
    ("VivoBrowser", r"VivoBrowser/"),
    ("QQ Browser Mobile", r"MQQBrowser/"),
    ("QQ Browser", r"QQBrowser/"),
    ("Baidu Browser", r"baidubrowser|BIDUBrowser"),
    ("Sogou Explorer", r"MetaSr"),
    ("Coc Coc", r"coc_coc_browser/"),
    ("Whale", r"Whale/"),
    ("Vivaldi", r"Vivaldi/"),
    ("Brave", r"\bBrave\b"),
    ("DuckDuckGo Mobile", r"\A(?=.*Mobile).*(?:DuckDuckGo|Ddg)/"),
    ("DuckDuckGo", r"(?:DuckDuckGo|Ddg)/"),
    ("Ecosia Android", r"Ecosia android"),
    ("Ecosia iOS", r"Ecosia ios"),
    ("Amazon Silk", r"Silk/"),
    ("Maxthon", r"Maxthon"),
    ("Puffin", r"Puffin/"),
    ("Epiphany", r"Epiphany/"),
    ("Konqueror", r"Konqueror/"),
    ("SeaMonkey", r"SeaMonkey/"),
    ("Pale Moon", r"PaleMoon/"),
    ("Waterfox", r"Waterfox/"),
    ("Firefox iOS", r"FxiOS/"),
    ("Chrome Mobile iOS", r"CriOS/"),
    ("IE Mobile", r"IEMobile"),
    ("IE", r"MSIE |Trident/"),
)
_WEB_VIEWS = (
    ("Chrome Mobile WebView", r"; wv\)|Version/[\d.]+ Chrome/"),
    (
        "Mobile Safari UI/WKWebView",
        r"\A(?!.*Safari/)(?=.*AppleWebKit).*iP(?:hone|ad|od)",
    ),
)
# Native apps that use the operating system's networking library.
_NATIVE_APPS = (("CFNetwork", r"CFNetwork/"), ("Dalvik", r"Dalvik/"))
_ENGINE_BROWSERS = (
    ("Firefox Mobile", r"\A(?=.*(?:Mobile|Tablet)).*Firefox/"),
    ("Firefox", r"Firefox/"),
    ("Chromium", r"Chromium/"),
    ("Chrome Mobile", r"\A(?=.*Mobile).*Chrome/"),
    ("Chrome", r"Chrome/"),
    ("BlackBerry WebKit", r"BlackBerry|BB10|PlayBook"),
    ("Android", r"Android \d"),
    ("Mobile Safari", r"\A(?=.*Mobile).*Safari/"),
    ("Safari", r"Safari/"),
)
# macOS apps append the CPU architecture to the Darwin version; phone and tablet apps do not.
_MOBILE_DARWIN_PATTERN = r"Darwin/[\d.]++(?! \((?:x86_64|i386|arm64)\))"
_OPERATING_SYSTEMS = (
    ("Windows Phone", r"Windows Phone"),
    ("Windows", r"Windows"),
    ("tvOS", r"Apple ?TV|tvOS"),
    ("iOS", rf"iP(?:hone|ad|od)|\biOS\b|{_MOBILE_DARWIN_PATTERN}"),
    ("HarmonyOS", r"HarmonyOS|OpenHarmony"),
    ("KaiOS", r"KAIOS"),
    ("Chromecast", r"CrKey"),
    ("Android", r"Android"),
    ("Chrome OS", r"CrOS"),
    ("Mac OS X", r"Mac OS X|Macintosh|Darwin/"),
    ("Tizen", r"Tizen"),
    ("webOS", r"[Ww]eb[O0]S"),
    ("Sailfish", r"Sailfish"),
    ("BlackBerry Tablet OS", r"RIM Tablet OS"),
    ("BlackBerry OS", r"BlackBerry|BB10"),
    ("Symbian OS", r"Symbian|SymbOS"),
    ("Kindle", r"Kindle/"),
    ("Roku", r"Roku"),
    ("Ubuntu", r"Ubuntu"),
    ("Fedora", r"Fedora"),
    ("Debian", r"Debian"),
    ("Linux Mint", r"Linux Mint"),
    ("Red Hat", r"Red Hat"),
    ("SUSE", r"SUSE"),
    ("FreeBSD", r"FreeBSD"),
    ("OpenBSD", r"OpenBSD"),
    ("NetBSD", r"NetBSD"),
    ("Solaris", r"SunOS"),
    ("Linux", r"Linux"),
)
# Android browsers include "Mobile" on phones. Apps omit it, so match those on the device model.
_TABLET_PATTERN = (
    r"iPad|Kindle|PlayBook|Tablet(?! PC)"
    r"|\A(?!.*(?:Mobi|Opera Mini))(?=.*(?:Safari|Chrome|Gecko)/).*Android"
    r"|\A(?!.*Mobi).*Android.*(?:\bSM-[TXP]\d|\bTB-?\w*\d|\bTab\b|Pad\b)"
)
_PHONE_PATTERN = (
    r"iPhone|iPod|Mobi|Opera Mini|Windows Phone|BlackBerry|BB10|Symbian|KAIOS|Android|\biOS\b"
    rf"|{_MOBILE_DARWIN_PATTERN}"
)


def full_labels(user_agent: Column) -> dict[str, Column]:
    """Return `browser`, `os` and `device_type` columns using the full taxonomy.

    Bots have their own browser families but no dedicated device type.
    """
    null_case = F.when(user_agent.isNull(), UNKNOWN)
    bot_cases = _add_cases(null_case, user_agent, _BOTS).when(
        user_agent.rlike(_GENERIC_BOT_PATTERN),
        F.regexp_extract(user_agent, _GENERIC_BOT_PATTERN, 1),
    )
    client_rules = (
        *_TOOLS,
        *_APPS,
        *_BRANDED_BROWSERS,
        *_WEB_VIEWS,
        *_NATIVE_APPS,
        *_ENGINE_BROWSERS,
    )
    device_rules = (("Tablet", _TABLET_PATTERN), ("Mobile", _PHONE_PATTERN))
    return {
        "browser": _add_cases(bot_cases, user_agent, client_rules).otherwise(OTHER),
        "os": _add_cases(null_case, user_agent, _OPERATING_SYSTEMS).otherwise(OTHER),
        "device_type": _add_cases(null_case, user_agent, device_rules).otherwise(
            "Desktop"
        ),
    }


def agent_kind(browser: Column) -> Column:
    """Classify a browser family from `full_labels` as browser, in_app, tool, robot or unknown."""
    return (
        F.when(browser.isin(UNKNOWN, OTHER), "unknown")
        .when(
            browser.isin(_family_names(_BRANDED_BROWSERS + _ENGINE_BROWSERS)), "browser"
        )
        .when(browser.isin(_family_names(_APPS + _WEB_VIEWS + _NATIVE_APPS)), "in_app")
        .when(browser.isin(_family_names(_TOOLS)), "tool")
        .otherwise("robot")
    )


def _add_cases(case_expr: Column, user_agent: Column, rules: Rules) -> Column:
    for family, pattern in rules:
        case_expr = case_expr.when(user_agent.rlike(pattern), family)
    return case_expr


def _family_names(rules: Rules) -> list[str]:
    return [family for family, _ in rules]
