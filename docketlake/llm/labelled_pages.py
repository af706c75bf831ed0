"""Hand-labelled pages that train the main-text model. All of their content is made up.

``data-main`` marks an element whose text belongs to the article, ``data-other`` one inside
it that does not. Everything below an element follows its mark until the next one.
"""

_LONG = "The council met on Tuesday to hear the plan for the harbour, which has been in the making for years and divides the town."
_MIDDLE = "Work on the bridge will start in spring, the office said."
_SHORT = "It rained."
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li></ul>'
#: Links that belong to an article, such as its sources.
_SOURCES = '<ul><li><a href="/1">The report of the harbour office</a></li><li><a href="/2">Minutes of May</a></li><li>Letters to the editor</li></ul>'

#: Classes and elements that hold running text which is not the article's.
_ASIDES = tuple(
    f'<div class="{name}"' for name in
    "comments comment commentlist sidebar notice cookie consent banner ad ads advert sponsored promo related share social "
    "newsletter subscribe popup modal widget login footer header menu respond reply disclaimer copyright teaser".split()
) + tuple(f"<{tag}" for tag in ("aside", "nav", "footer", "form", "header", "section class=comments", "ol class=comments", "div id=comments"))


def _pages_with(aside: str) -> tuple[str, str]:
    """One page with the aside beside the article, one with it inside."""
    end = f"</{aside[1:].split()[0]}>"
    return (
        f"""<body><nav>{_LINKS}</nav><article data-main><h1>{_SHORT}</h1><p>{_LONG}</p><p>{_SHORT}</p>{_SOURCES}</article>
        {aside}><p>{_LONG}</p><p>{_MIDDLE}</p>{end}{aside}>{_LONG}{end}<footer>{_MIDDLE}</footer></body>""",
        f"""<body><nav>{_LINKS}</nav><div class="content" data-main><h1>{_SHORT}</h1><p>{_LONG}</p><p>{_MIDDLE}</p>
        {aside} data-other><p>{_LONG}</p><p>{_LONG}</p><p>{_SHORT}</p>{end}{aside} data-other><p>{_MIDDLE}</p>{end}<p>{_SHORT}</p></div><footer>{_MIDDLE}</footer></body>""",
    )


LABELLED_PAGES = (
    *(page for aside in _ASIDES for page in _pages_with(aside)),
    f"""<body><header class="site-header"><div class="logo"><a href="/">The Paper</a></div><nav>{_LINKS}</nav></header>
    <div class="cookie-notice"><p>We use cookies to improve this site. Please accept them.</p></div>
    <main><article data-main><h1>Harbour plan</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_MIDDLE}</p><h2>What next</h2><p>{_LONG}</p>
    <blockquote><p>{_MIDDLE}</p></blockquote><ul><li>{_SHORT}</li><li>{_MIDDLE}</li></ul>
    <div class="ad advert" data-other>Buy one, get one free today.</div></article></main>
    <aside class="sidebar"><h3>Most read</h3>{_LINKS}<p>{_MIDDLE}</p></aside>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{_MIDDLE}</p></div><div class="comment reply"><p>{_LONG}</p></div></section>
    <footer><p>All rights reserved.</p>{_LINKS}</footer></body>""",
    f"""<body><div id="menu">{_LINKS}</div><div class="breadcrumbs"><a href="/">Home</a></div>
    <div class="content post-body" data-main><h1>A quiet river</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_SHORT}</p>
    <table><tr><td>{_SHORT}</td><td>{_MIDDLE}</td></tr></table><pre>{_MIDDLE}</pre>
    <div class="share social" data-other><a href="/s">Share</a></div><div class="related promo" data-other><h3>Read more</h3>{_LINKS}</div></div>
    <div class="newsletter subscribe"><form><label>Your mail address</label><button>Sign up</button></form></div>
    <div class="respond comment-list"><h3>Leave a reply</h3><div class="comment-body"><p>{_LONG}</p></div><form><p>{_SHORT}</p><textarea>Write here</textarea><button>Send</button></form></div>
    <div id="footer" class="copyright"><p>{_MIDDLE}</p></div></body>""",
    f"""<body><div class="banner ads sponsored"><p>{_MIDDLE}</p></div><nav class="navbar navigation">{_LINKS}</nav>
    <article class="entry story" data-main><header><h1>Snow in June</h1><p>{_MIDDLE}</p></header><p>{_LONG}</p><p>{_SHORT}</p><p>{_SHORT}</p>
    <figure><figcaption>{_SHORT}</figcaption></figure><section><h2>Why</h2><p>{_LONG}</p><p>{_MIDDLE}</p></section>
    <aside data-other><p>{_MIDDLE}</p></aside><footer data-other><p>{_SHORT}</p></footer>
    <section class="comments discussion" data-other><p>{_LONG}</p><p>{_SHORT}</p></section></article>
    <div class="widget login"><form><p>Log in to vote</p><select><option>One</option></select></form></div>
    <div class="popup modal consent gdpr" role="dialog"><p>{_LONG}</p></div><footer class="legal"><div>{_MIDDLE}</div></footer></body>""",
    f"""<body><div class="top header">{_LINKS}<form class="search"><button>Search</button></form></div>
    <div class="article text main" data-main><h1>Bread</h1><div><p>{_LONG}</p></div><div><p>{_MIDDLE}</p><p>{_LONG}</p></div><p>{_SHORT}</p><ol><li>{_SHORT}</li><li>{_MIDDLE}</li></ol></div>
    <div class="pagination pager"><a href="/2">Next</a></div><div class="notice alert warning"><p>{_MIDDLE}</p></div>
    <div class="sidebar right"><div class="widget tags"><a href="/t">bread</a></div><p>{_LONG}</p></div></body>""",
    f"""<body><nav>{_LINKS}</nav><div data-main><h1>Plain page</h1><p>{_LONG}</p><p>{_LONG}</p><p>{_MIDDLE}</p><p>{_SHORT}</p></div>
    <div class="disqus reviews feedback"><p>{_LONG}</p></div><footer><p>{_SHORT}</p></footer></body>""",
    # Text that stands directly in the page.
    """<body><h1 data-main>How to keep bees</h1><p data-main>A colony needs a dry place that gets the morning sun, and some water close by.</p>
    <p data-main>Look into the hive once a week from April on.</p><h2 data-main>Winter</h2><p data-main>Feed them before the first frost, then leave them alone.</p>
    <hr><address>Written by the club. Mail us.</address></body>""",
    """<body><ul class="menu"><li><a href="/">Start</a></li><li><a href="/faq">Questions</a></li></ul><h1 data-main>Opening of the new line</h1>
    <p data-main>Trams run to the hospital from Monday. The ride takes eleven minutes, half of what the bus needed.</p><p data-main>Tickets cost the same as before.</p>
    <blockquote data-main>We have waited for this since 1998, said the mayor.</blockquote><ol data-main><li>Buy a ticket.</li><li>Stamp it.</li></ol>
    <div class="bottom"><a href="/imprint">Imprint</a></div></body>""",
    """<h1 data-main>Soup for four</h1><p data-main>Cut the leeks, wash them well and cook them slowly in butter until they are soft.</p><p data-main>Add stock.</p>
    <table data-main><tr><td>Leeks</td><td>three</td></tr><tr><td>Butter</td><td>a spoon</td></tr></table><p data-main>Serve it hot, with bread and a little cheese on top.</p>""",
    """<p data-main>The committee published its report yesterday. It names four causes of the accident and asks for new rules.</p>
    <p data-main>None of them is cheap.</p><pre data-main>cause one: rust</pre>""",
    # Plain boxes without names.
    """<body><div><a href="/">The Valley Post</a></div><div data-main>Two hikers were found on Sunday after a night in the snow. Both are well, the rescue team said.
    <br>They had lost the path in fog.</div><div><a href="/more">More stories</a> <a href="/mail">Mail</a></div></body>""",
    """<body><div><div><a href="/a">A</a> <a href="/b">B</a></div><div data-main><h2>Lecture notes</h2><div>A group is a set with an operation that can be undone.</div>
    <div>Every group has one neutral element, and only one.</div><table><tr><th>Name</th><th>Order</th></tr><tr><td>Klein</td><td>4</td></tr></table></div></div></body>""",
    # Articles that list links of their own.
    """<body><nav><a href="/">Home</a></nav><article data-main><h1>Ten museums for a wet weekend</h1><p>We asked readers where they go when it rains, and these came up most.</p>
    <ul><li><a href="/m1">The Museum of Salt</a></li><li><a href="/m2">The Railway Hall</a></li><li><a href="/m3">Glass and Light</a></li><li>The old mint</li></ul>
    <p><a href="/map">A map of all of them</a></p><p>Most open at ten.</p></article><footer><a href="/imprint">Imprint</a></footer></body>""",
    """<body><main data-main><h1>Sources</h1><p>The figures in this series come from public records.</p><ol><li><a href="/r1">Census of 2010</a></li>
    <li><a href="/r2">Harbour accounts, 1911 to 1954</a></li></ol><dl><dt><a href="/t">Tonnage</a></dt><dd>What a ship can carry.</dd></dl></main></body>""",
)
