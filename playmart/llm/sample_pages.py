"""Labelled web pages for the block classifier, written for this purpose; all their content is made up.

Blocks that belong to the main text carry the attribute ``data-main``.
"""

PAGES = (
    # A blog post with menus, an advert and a footer around an article element.
    """<html><head><title>Mending a kettle</title></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/all">All posts</a></li><li><a href="/about">About us</a></li></ul></nav>
    <div class="ad">Buy three garden hoses today and pay for only two of them, while stocks last.</div>
    <div><p>This site was last changed on a Sunday, when the writer had nothing better to do than that.</p></div>
    <article><h1 data-main>Mending a kettle</h1><p data-main>My kettle stopped last week, and the shop wanted more for a new
    one than I cared to pay. So I took it apart on the kitchen table.</p><p data-main>It was the switch.</p>
    <p data-main>A drop of oil and a new spring later it boils again, and the <a href="/spring">spring cost next to nothing</a>.</p>
    <p data-main>Done.</p></article>
    <footer>All words on this site may be copied as long as the writer is named next to them.</footer></body></html>""",
    # A news page built from plain divisions, with a sidebar, a notice and comments.
    """<html><body><div id="header"><h2>The Valley Post</h2><p>News since long ago</p></div>
    <div class="cookie-notice"><p>We keep small files on your computer so that the site knows you when you return.</p></div>
    <div class="content"><h1 data-main>Bridge opens after two years</h1><p data-main>The new bridge over the brook was opened
    on Monday by the mayor, who walked across it first.</p><p data-main>Farmers had waited for it since the flood.</p>
    <ul><li data-main>It is forty steps long.</li><li data-main>It carries one cart at a time.</li></ul>
    <blockquote data-main>We shall never swim to market again.</blockquote></div>
    <div class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Goat found on roof of town hall</a></li>
    <li><a href="/2">Baker wins prize for longest loaf</a></li></ul><p>Weather: rain until Thursday, then wind.</p></div>
    <div id="comments"><h3>Comments</h3><p>I crossed it twice on the first day and it did not even shake, well done to all.</p>
    <article class="comment"><p>About time.</p></article></div></body></html>""",
    # Sections of a main element; forms and shared links inside the page.
    """<body><header><h1>Recipes</h1><a href="/login">Log in</a></header><main><section><header><h1 data-main>Barley soup</h1></header>
    <p data-main>Wash the barley and leave it in cold water overnight.</p><h2 data-main>Cooking</h2>
    <p data-main>Boil it with a carrot for an hour, then add salt.</p><p data-main>Serve hot.</p>
    <table><tr><td data-main>Barley</td><td data-main>two cups</td></tr></table></section>
    <form><p>Send us your own recipe and we will cook it next week in our kitchen.</p></form>
    <div class="share"><a href="/s">Tell a friend</a></div>
    <aside><p>Our cook has worked in six kitchens and owns more than forty spoons.</p></aside></main>
    <footer><p>Contact</p><a href="/terms">Terms</a></footer></body>""",
    # No element or name tells the parts apart: only words and links do.
    """<body><div><a href="/a">Start</a> <a href="/b">Maps</a> <a href="/c">Boats</a></div>
    <p data-main>The lake freezes in most winters, and the ice is thick enough for a horse by the end of January.</p>
    <p data-main>In spring the boats are painted and put back on the water, which takes the whole village three days.</p>
    <p data-main>Visitors may row as far as the island, where a small hut offers shelter from the wind and the rain.</p>
    <div><a href="/d">Next lake</a></div><div><a href="/e">Previous lake</a> <a href="/f">List of lakes</a></div></body>""",
    """<body><table><tr><td><a href="/x">Index</a></td><td><a href="/y">Search this site</a></td></tr></table>
    <h1 data-main>How to fold a paper hat</h1>
    <p data-main>Take a sheet of paper that is longer than it is wide, and fold it once across the middle so that the edges meet.</p>
    <p data-main>Fold both upper corners down to the centre, then turn up the strip at the bottom on either side of the hat.</p>
    <p><a href="/z">More things to fold</a></p></body>""",
    # An article whose first block is a list of links, and reader comments inside the article.
    """<body><nav><a href="/">Home</a></nav><article><h1 data-main>Three walks</h1>
    <ul><li data-main><a href="#hill">The hill</a></li><li data-main><a href="#wood">The wood</a></li></ul>
    <p data-main>Each walk takes an afternoon.</p><p data-main>Bring water.</p>
    <div class="advert"><p>Boots at half price in our shop by the station until the end of the month.</p></div>
    <section class="comments"><p>The second walk was closed when we came, but the warden let us pass after a chat.</p></section>
    </article><div role="navigation"><a href="/w">More walks</a></div></body>""",
)
