"""The forgiving HTML tree on made-up page snippets (all markup here is invented)."""

from jobsift.functions import html as H
from jobsift.operators.extract import _cards, _detail_fields


def test_fragment_text_joins_nodes_and_decodes_entities():
    assert H.fragment_text("<p>SQL &amp; Spark</p><p>ETL</p>") == "SQL & SparkETL"
    assert H.fragment_text('a &quot;b&quot; &copy; &middot; c') == 'a "b" © · c'
    assert H.fragment_text(None) is None
    assert H.fragment_text("") == ""


def test_script_and_style_text_is_left_out():
    doc = "<div>x<script>var a='</p>';</script><style>p{}</style>y</div>"
    assert H.text(H.parse(doc)) == "xy"


def test_unclosed_and_stray_tags():
    root = H.parse("<nav><a href='/'>Start</a> <a href='/l'>Login<br></nav><main><p>one<p>two</main></span>")
    links = H.find_all(root, H.tag_is("a"))
    assert [a.get("href") for a in links] == ["/", "/l"]
    main = H.find_first(root, H.tag_is("main"))
    assert [H.text(p) for p in H.find_all(main, H.tag_is("p"))] == ["one", "two"]


def test_cut_off_document_keeps_what_was_read():
    root = H.parse('<div class="job_seen_beacon"><h2><a href="/v?1">Data Eng')
    assert _cards("findwork", root) == [("/v?1", "Data Eng", "", None, None)]


def test_card_selectors_per_board():
    tech = '<div item="[object Object]"><a href="/o/1"><h3>A</h3></a></div><div item="x"><a href="/o/2"></a></div>'
    assert _cards("techjobs", H.parse(tech)) == [("/o/1", None, None, None, None)]
    nobs = ('<div class="list-container ng-star-inserted"><a href="/j/1">x</a><a>no link</a></div>'
            '<div class="list-container"><a href="/j/9">not a card</a></div>')
    assert _cards("nobsjobs", H.parse(nobs)) == [("/j/1", None, None, None, None),
                                                 (None, None, None, None, None)]
    stellen = ('<div class="res-urswt x"><h2><a href="/s/1">T1</a></h2><span class="res-btchsq">C1</span>'
               '<span class="res-1qh7elo">Berlin</span><span data-at="job-item-work-from-home">Home-Office</span></div>'
               '<div class="res-urswt"><h2><a href="/s/2">T2</a></h2><span class="res-btchsq">C2</span>'
               '<span class="res-1qh7elo">Bonn</span></div>')
    assert _cards("stellenweb", H.parse(stellen)) == [
        ("/s/1", "T1", "C1", "Berlin", "Home-Office"), ("/s/2", "T2", "C2", "Bonn", None)]


def test_detail_fields_take_first_or_last_match():
    stellen = ('<ul><li class="job-ad-display-ve6qfw at-listing__list-icons_contract-type">'
               '<span class="job-ad-display-1whr5zf">Old</span></li>'
               '<li class="job-ad-display-ve6qfw at-listing__list-icons_contract-type">'
               '<span class="job-ad-display-1whr5zf">Feste Anstellung</span></li></ul>'
               '<div data-at="job-ad-content">short</div><div data-at="job-ad-content"><p>full</p> text</div>')
    assert _detail_fields("stellenweb", H.parse(stellen)) == ("full text", "Feste Anstellung", "")
    find = ('<div id="jobDescriptionText"><p>Do &amp; learn</p></div>'
            '<div data-testid="jobsearch-OtherJobDetailsContainer">Vollzeit</div>')
    assert _detail_fields("findwork", H.parse(find)) == ("Do & learn", "", "Vollzeit")
    assert _detail_fields("findwork", H.parse("<html>")) == ("", "", "")
