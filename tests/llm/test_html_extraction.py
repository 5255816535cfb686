import time

from accessflow.llm import html_extraction as hx

PAGES = "page_id long, url string, html string, path string"


def made_up_page(body, extra=""):
    return (
        '<!DOCTYPE html><html><head><title>T &amp; t</title><script>var t="</p>";</script></head><body>'
        f'<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>{body}{extra}'
        "<footer>&copy; us <!-- ad --></body></html>"
    )


def test_text_without_what_surrounds_it():
    page = made_up_page(
        "<article><h1>A  title</h1><p><b>First\n&lt;one&gt;<br>line<p>Second&nbsp;<i>part</i>s</p>loose"
        "<ul><li>x<li>y</ul><form>Name <input></form><section id=comments><p>Nice!</p></section><p>End</article>",
        "<div class='cookie-notice'>We use cookies</div>",
    )
    assert hx.page_text(page, None) == "A title\n\nFirst <one> line\n\nSecond parts\n\nloose\n\nx\n\ny\n\nEnd"


def test_names_count_whole_and_never_drop_the_article():
    story = "<p>" + "A long story. " * 20 + "</p>"
    text = ("A long story. " * 20).strip()
    for start, end in [
        ('<div class="content with-sidebar">', "</div>"),
        ('<main class="no-sidebar">', "</main>"),
        ('<article class="post comments-open category-social">', "</article>"),
        ('<article class="social">', "</article>"),
        ('<div class="widget"><div id="sidebar">', "</div></div>"),
        ("<form action=/>", "</form>"),
        ('<div title="a hidden gem" data-class="ad">', "</div>"),
    ]:
        aside = '<div class="sidebar">Links</div><div class="ad">Buy</div><div class="comments-area">Nice!</div>'
        assert hx.page_text(made_up_page(start + story + aside + end), None) == text
    assert hx.page_text(made_up_page(f"<article><p>Short.</p><div id=comments>{story}</div></article>"), None) == "Short."
    assert hx.page_text(made_up_page("<article><p>Seen</p><p hidden>Not</p><p class='x' HIDDEN=''>Nor</p></article>"), None) == "Seen"


def test_headings_and_paragraphs_beside_the_container_are_kept(spark):
    story = "<p>" + "word " * 400 + "</p>"
    text = ("word " * 400).strip()
    pages = [
        made_up_page(f'<h1>Title</h1><p>Lead</p><div class="content">{story}</div>'),
        made_up_page(f'<div class="wrap"><h1>Title</h1><div class="content">{story}</div></div><div>Elsewhere</div>'),
    ]
    rows = [(i, f"http://host{i % 2}.example/{i}", pages[i % 2], None) for i in range(4)]
    got = {r.page_id: r.text for r in hx.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[0] == got[2] == f"Title\n\nLead\n\n{text}"
    assert got[1] == got[3] == f"Title\n\n{text}"


def test_pages_follow_the_vote_of_their_host(spark):
    story = "".join(f"<p>Paragraph {i} of a long story.</p>" for i in range(9))
    votes = [made_up_page(f'<div class="post-{i}">{story}</div><div class="box">Short remark</div>') for i in range(5)]
    short = made_up_page('<div class="post-77"><p>Brief.</p></div><div class="box">A remark longer than the story</div>')
    rows = [(i, "https://u@a.example:80/x", p, "clash") for i, p in enumerate([*votes, short])]
    rows += [(10, "http://B.example/1", short, None), (11, None, None, None), (12, "::", "", None), (11, None, "plain", None)]
    rows += [(13, "http://a.example", "<p>No such path</p>", None), (14, None, "<p>" + "long " * 50_000, None)]
    got = hx.extract_text(spark.createDataFrame(rows, PAGES).repartition(3)).collect()
    assert len(got) == len(rows)
    text = {(r.page_id, r.n_chars): r.text for r in got}
    assert text[5, 6] == "Brief."
    assert text[10, 30] == "A remark longer than the story"
    assert text[11, 0] == text[12, 0] == ""
    assert text[11, 5] == "plain"
    assert text[13, 12] == "No such path"
    assert text[14, 249_999] == "long " * 49_999 + "long"
    assert all(r.text.count("Paragraph") == 9 and "remark" not in r.text for r in got if r.page_id < 5)


def test_broken_tags_end_as_in_browsers():
    story = "<article><p>Story.</p></article>"
    for broken, text in [
        ('<div class="ad"">Buy now</div>' + story, "Story."),
        ("<div class='ad' ' x=>Buy now</div>" + story, "Story."),
        ('<p title=">">a &gt; b</p>', "a > b"),
        ("<p>1 < 2, <b class=x y'>3</b></p>", "1 < 2, 3"),
        ("<p>Seen</p><a href=x <p Lost in the tag", "Seen"),
        ("<p>Seen</p><a href='x>No end of the quote", "Seen\n\nNo end of the quote"),
        ("<p>Seen</p><script src=x>var a = '<p>';", "Seen"),
        ("<p>Seen</p><!-- <p>Lost", "Seen"),
    ]:
        assert hx.page_text(f"<body>{broken}", None) == text


def test_an_article_keeps_the_headings_of_its_header():
    page = "<article><header><h1>Title</h1><p>By us</p><nav><h2>Menu</h2></nav></header><p>Story.</p></article>"
    assert hx.page_text(made_up_page(f"<header><h1>Site</h1></header>{page}"), None) == "Title\n\nStory."


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<a ", "<div>", "<b>", "</i>", "<script ", "<!x", '<a b="', "<p>x", "<!-- ", "<div class=a1>x<i>", "<header>"):
        page = "<i>" + part * (1_000_000 // len(part))
        start = time.process_time()
        hx.page_text(page, None)
        assert time.process_time() - start < 12, part


def test_empty_table(spark):
    assert hx.extract_text(spark.createDataFrame([], PAGES)).collect() == []
