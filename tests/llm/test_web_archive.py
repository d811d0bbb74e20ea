"""Fields of metadata records."""

import time

import pytest

from ledgerloom.llm.web_archive import derive_records, metadata_fields, plain_text


def test_every_response_header_is_kept_in_order():
    headers = ("HTTP/1.1 200 OK\r\nDate: Mon, 01 Jan 2024 00:00:00 GMT\r\nLink: </a>; rel=next\r\nX-Robots-Tag: noindex,\r\n"
               "  nofollow\r\nLink: </b>; rel=prev\r\nX-Empty:\r\nContent-Length: 12\r\n\r\n")
    assert metadata_fields(headers, "", "sha1:A").split("\r\n") == [
        "http-status: HTTP/1.1 200 OK", "date: Mon, 01 Jan 2024 00:00:00 GMT", "link: </a>; rel=next",
        "x-robots-tag: noindex, nofollow", "link: </b>; rel=prev", "x-empty: ", "content-length: 12",
        "source-payload-digest: sha1:A", ""]
    assert metadata_fields(None, "", "sha1:A") == "source-payload-digest: sha1:A\r\n"


def test_what_never_ends_hides_nothing():
    page = "<!-- a --><p>one</p><script>x</script> two <SCRIPT>three <style>s</style> <!-- four <b"
    assert plain_text(page) == "one\ntwo three <!-- four <b"


@pytest.mark.parametrize("opened", ["<script ", "<!-- ", "<p ", "<title>", "<html ", "<a "])
def test_large_pages_of_unclosed_tags_take_seconds(opened):
    for page in (opened * 400_000, opened * 400_000 + ">"):
        start = time.monotonic()
        plain_text(page)
        metadata_fields("", page, "sha1:A")
        assert time.monotonic() - start < 30


def test_no_responses_give_no_records(spark):
    columns = "record_id string, target_uri string, record_date string, http_headers string, payload string, payload_digest string"
    assert derive_records(spark.createDataFrame([], columns)).isEmpty()
