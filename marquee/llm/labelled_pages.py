"""Labelled pages that the main-text model is trained on (invented for this purpose).

``label`` holds for an element and what is below it: ``main`` is article text,
``other`` is anything around or inside it that isn't, and ``frame`` (the
default) only holds parts together.  LONG and LINE stand for a long and a short
text.
"""

LONG = (
    "The ferry left the island shortly after noon, carrying forty passengers and the mail, and it reached the "
    "harbour two hours later because the wind had turned. Nobody on board had expected to see snow in April."
)
LINE = "A short remark on the weather."

_NAV = '<nav label="other"><ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">Sport</a></li></ul></nav>'
_MENU = '<div class="menu" id="top-menu" label="other"><ul><li><a href="/a">Start</a></li><li><a href="/b">Topics</a></li></ul></div>'
_HEADER = '<header class="site-header" label="other"><a href="/" class="logo">The Daily Page</a><p>LINE</p></header>'
_FOOTER = '<footer label="other">&copy; The Daily Page &middot; LINE</footer>'
_FOOT = '<div id="footer" class="footer" label="other"><p>LINE</p><a href="/i">Imprint</a> <a href="/p">Privacy</a></div>'
_AD = '<div class="ad" label="other">LINE</div>'
_ADVERT = '<div class="advert sponsored banner promo" id="ads" label="other"><p>LONG</p><a href="/x">Buy now</a></div>'
_COOKIE = '<div class="cookie notice consent banner" role="alert" label="other"><p>LONG</p><button>Accept</button></div>'
_ASIDE = '<aside class="sidebar related" label="other"><h3>Read also</h3><p>LONG</p><ul><li><a href="/r">LINE</a></li></ul></aside>'
_SIDE = '<div id="sidebar" class="widget side" label="other"><h2>Most read</h2><ul><li><a href="/r">LINE</a></li></ul><p>LINE</p></div>'
_COMMENTS = '<section id="comments" class="comments" label="other"><h2>Comments</h2><div class="comment"><p>LONG</p></div><div class="comment reply"><p>LINE</p></div></section>'
_TALK = '<ol class="comment-list discussion responses" label="other"><li class="comment"><p>LONG</p></li><li class="comment"><p>LINE</p></li></ol>'
_FORM = '<form class="newsletter subscribe signup" label="other"><label>LINE</label><p>LONG</p><input type="text"></form>'
_SHARE = '<div class="share social tags" label="other"><a href="/s">Share</a> <a href="/t">Post</a></div>'
_CRUMBS = '<div class="breadcrumb pagination" label="other"><a href="/a">Home</a> <a href="/b">News</a></div>'
_TITLE = '<header label="other"><h1>LINE</h1></header>'
_LIST = "<ul><li>LINE</li><li>Snow</li><li>Wind</li></ul><ol><li>LINE</li><li>Rain</li></ol>"
_BODY = "<h1>LINE</h1><p>LONG</p><p>LINE</p><h2>LINE</h2><p>LONG</p>"
_BARE = '<h1 label="main">LINE</h1><p label="main">LONG</p><p label="main">LINE</p><p label="main">LONG</p>'
_RICH = (
    "<h1>LINE</h1><p>LONG</p><blockquote><p>LONG</p></blockquote><ul><li>LINE</li><li>LONG</li></ul>"
    "<figure><figcaption>LINE</figcaption></figure><table><tr><td>LINE</td><td>12</td></tr></table><pre>LINE</pre><p>LONG</p>"
) + _LIST

PAGES = tuple(
    f"<html><body>{page}</body></html>"
    for page in (
        f'{_NAV}{_AD}<article label="main">{_BODY}</article>{_FOOTER}',
        f'{_HEADER}{_NAV}<main><article class="post" label="main">{_RICH}{_SHARE}</article>{_COMMENTS}</main>{_ASIDE}{_FOOTER}',
        f'{_COOKIE}{_MENU}<div id="wrapper"><div class="content" id="content" label="main">{_BODY}</div>{_SIDE}</div>{_FOOT}',
        f'{_HEADER}<div class="container"><div class="row"><div class="article-body story text" label="main">{_RICH}</div>{_ADVERT}</div></div>{_TALK}{_FOOT}',
        f'{_NAV}<main role="main"><section class="entry-content" label="main">{_BODY}{_AD}<p>LONG</p></section>{_FORM}</main>{_FOOTER}',
        f'{_CRUMBS}<article label="main"><header><h1>LINE</h1><p>LINE</p></header><p>LONG</p>{_ADVERT}<p>LONG</p><section><h2>LINE</h2><p>LONG</p></section>{_FORM}</article>{_ASIDE}{_COMMENTS}{_FOOTER}',
        f'{_HEADER}{_MENU}<div id="page"><div id="main"><div class="post entry" label="main"><h1>LINE</h1><div>LONG</div><div>LINE</div></div>{_TALK}</div>{_SIDE}</div>{_FOOT}',
        f'{_TITLE}{_NAV}<article label="main"><h1>LINE</h1><p>LINE</p><p>LINE</p></article>{_COOKIE}{_FOOTER}',
        f'{_NAV}<article label="main"><p>LINE</p>{_ASIDE}<p>LONG</p>{_COMMENTS}</article>{_SHARE}{_FOOTER}',
        f'{_MENU}<table><tr><td>{_SIDE}</td><td class="content" label="main">{_BODY}</td></tr></table>{_FOOT}',
        f'{_TITLE}<main label="main">{_BODY}</main>{_FORM}{_FOOTER}',
        f'{_BARE}',
        f'{_TITLE}{_BARE}{_FOOT}',
        f'{_TITLE}<div class="text" label="main">{_BODY}</div>{_FOOT}',
        f'{_NAV}<article label="main"><h1>LINE</h1>{_LIST}{_LIST}</article>{_FOOTER}',
        f'{_MENU}{_BARE}{_FOOT}',
        f'{_TITLE}{_NAV}{_BARE}{_COMMENTS}{_FOOTER}',
        f'{_COOKIE}<div class="main-content" label="main"><h1>LINE</h1><p>LINE</p><p>LONG</p>{_COMMENTS}</div>{_FOOT}',
        f'{_CRUMBS}<div id="main-content" class="main" label="main">{_BODY}{_TALK}</div>{_SIDE}{_FOOTER}',
        f'{_TITLE}{_NAV}<article label="main"><h1>LINE</h1><p>LONG</p>{_LIST}<p>LINE</p></article>{_FOOTER}',
        f'{_TITLE}{_MENU}<div class="text body" label="main"><h2>LINE</h2>{_LIST}<p>LONG</p></div>{_SIDE}{_FOOT}',
        f'{_NAV}{_AD}<article label="main"><h1>LINE</h1><div class="text"><p>LONG</p><p>LONG</p></div></article>{_ADVERT}{_FOOTER}',
    )
)
