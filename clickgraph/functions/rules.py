"""Title rules of the clean page-view table.

A clean row is an English desktop or mobile view of an ordinary article. The
rules apply to the decoded title; prefixes and suffixes compare in lower case,
special pages and domains compare exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Project codes of English desktop and English mobile traffic.
ENGLISH_DOMAINS = ("en", "en.m")

# The 34 namespace prefixes whose pages are not articles (lower case, with colon).
NAMESPACE_PREFIXES = (
    "special:", "media:", "talk:", "user:", "user_talk:", "wikipedia:",
    "wikipedia_talk:", "file:", "timedtext:", "file_talk:", "timedtext_talk:", "mediawiki:",
    "mediawiki_talk:", "template:", "template_talk:", "help:", "help_talk:", "category:",
    "category_talk:", "portal:", "portal_talk:", "topic:", "book:", "book_talk:", "draft:",
    "draft_talk:", "module:", "gadget:", "module_talk:", "gadget_talk:", "education_program:",
    "gadget_definition:", "education_program_talk:", "gadget_definition_talk:",
)

# The 20 title endings of media files and disambiguation pages (lower case).
EXCLUDED_SUFFIXES = (
    ".png", ".gif", ".jpg", ".jpeg", ".tiff", ".tif", ".xcf", ".mid", ".ogg", ".ogv", ".svg",
    ".djvu", ".oga", ".flac", ".opus", ".wav", ".webm", ".ico", ".txt", "_(disambiguation)",
)

# Site pages that are not articles (exact, case-sensitive).
SPECIAL_PAGES = ("404.php", "Main_Page", "-")

# The 30-day window of the page-view report.
WINDOW_START = "2018-03-08"
WINDOW_DAYS = 30

# Reasons a raw page-view line is rejected, in the order they are checked.
REJECT_REASONS = (
    "out_of_window", "field_count", "domain", "namespace", "suffix",
    "special_page", "first_letter", "views",
)


def _alternation(values) -> str:
    # Longest first, so that "tiff" is tried before "tif" when extracting a match.
    return "|".join(re.escape(v) for v in sorted(values, key=len, reverse=True))


def namespace_of(title: Column, prefixes=NAMESPACE_PREFIXES) -> Column:
    """The listed prefix the lower-cased title starts with, or '' when none."""
    return F.regexp_extract(F.lower(title), "^(" + _alternation(prefixes) + ")", 1)


def suffix_of(title: Column, suffixes=EXCLUDED_SUFFIXES) -> Column:
    """The listed ending the lower-cased title ends with, or '' when none."""
    return F.regexp_extract(F.lower(title), "(" + _alternation(suffixes) + r")\z", 1)


def has_namespace(title: Column, prefixes=NAMESPACE_PREFIXES) -> Column:
    return F.lower(title).rlike("^(" + _alternation(prefixes) + ")")


def has_excluded_suffix(title: Column, suffixes=EXCLUDED_SUFFIXES) -> Column:
    return F.lower(title).rlike("(" + _alternation(suffixes) + r")\z")


def is_special_page(title: Column, pages=SPECIAL_PAGES) -> Column:
    return title.isin(list(pages))


def starts_lowercase_ascii(title: Column) -> Column:
    """Titles starting with ASCII a-z are dropped; other lower-case letters stay."""
    return title.rlike("^[a-z]")
