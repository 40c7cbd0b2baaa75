"""Web pages whose blocks are labelled, to train the main-text model on.

The pages are written for this purpose and follow common layouts. An element with the
attribute `keep` holds main text; all other text on a page is not part of it.
"""

LABELLED_PAGES = (
    """<html><head><title>River life</title><style>p{margin:0}</style></head><body>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Sport</a></li></ul></nav>
    <div class="ad">Buy new shoes today at half the price.</div>
    <article keep><h1>River life returns after the flood</h1><p>Fish and birds came back to the lower river this spring,
    and people who live on its banks say that the water has not been so clear for many years.</p><p>It is early.</p>
    <p>Volunteers counted forty kinds of birds in one week, which is more than in any year before.</p></article>
    <footer>&copy; river.example &middot; All rights reserved.</footer></body></html>""",
    """<html><body><header><h1>The Daily Page</h1><p>News for everyone, every day</p></header>
    <div class="cookie-notice"><p>We use cookies to make this site work. Read our policy and accept.</p><button>Accept</button></div>
    <main><div class="post-content" keep><h2>How to bake bread</h2><p>Mix flour, water, salt and yeast, and leave the dough
    to rest in a warm place until it has grown to twice its size.</p><ul><li>Flour: 500 g</li><li>Water: 350 ml</li></ul>
    <blockquote>Good bread takes time.</blockquote></div>
    <div class="comments"><h3>Comments</h3><p>Anna: I tried this at the weekend and it came out very well, thank you!</p>
    <p>Ben: How long do you bake it for?</p></div></main>
    <aside class="sidebar"><h3>Related</h3><ul><li><a href="/x">Ten soups</a></li><li><a href="/y">Cakes</a></li></ul></aside>
    <footer><p>Contact us</p><p>Imprint and privacy</p></footer></body></html>""",
    """<html><body><div id="header"><a href="/">Logo</a></div><div id="menu"><a href="/1">Start</a> <a href="/2">Shop</a></div>
    <div id="content" keep><h1>Old town walks</h1><p>The walk begins at the north gate and follows the wall for about a mile,
    past gardens and small workshops.</p><p>Short.</p><table><tr><td>Length</td><td>4 km</td></tr></table></div>
    <div id="sidebar"><p>Subscribe to our newsletter and never miss a story from us again.</p>
    <form action="/s"><label>E-mail</label><input><button>Subscribe</button></form></div>
    <div id="footer">Terms of use | Privacy | Copyright 2020</div></body></html>""",
    """<html><body><nav><a href="/1">One</a><a href="/2">Two</a></nav><article><header keep><h1>Night trains</h1></header>
    <div class="share"><a href="/s1">Share</a><a href="/s2">Tweet</a></div><p keep>More people travel by night than ten years ago, and railways
    have begun to order new sleeping cars for the long routes.</p><div class="advert">Cheap flights from 19 euros. Book now!</div>
    <p keep>The first of them will run next winter.</p><section class="comments"><p>Carl: I took one last year, and I would do it again at any time.</p>
    </section></article><div class="banner">Sale ends soon</div><footer>Night news</footer></body></html>""",
    """<html><body><div class="nav-bar"><ul><li><a href="/">Home</a></li></ul></div><div class="alert notice">This site will be down for repairs on Sunday night.</div>
    <section class="entry" keep><h1>Stars in August</h1><p><b>Look up after midnight, when the moon has set.</b><br></p><p>Each year the earth passes
    through dust that a comet left behind, and it burns high above us.</p><p>See the <a href="/map">map</a> for dark places.</p></section>
    <div class="related-posts"><h4>You may also like</h4><a href="/q">Planets in May</a></div>
    <div class="promo sponsored">Telescopes from our partner, now with free delivery to your door.</div>
    <footer class="site-footer"><p>Made with care in a small town by the sea.</p></footer></body></html>""",
    """<html><body><p keep>A plain page has no frame around its text, only paragraphs that follow each other from the top to the end.</p>
    <p keep>It has nothing else.</p></body></html>""",
)
