"""Hand-written, hand-labelled pages, separate from the starter layouts. All text is synthetic.

This is a held-out set: it was not used to select the content model's features or layouts.
"""

KEEP = 'data-label="content"'
DROP = 'data-label="clutter"'

PAGES = {
    "blog": f"""<div id=page class="hfeed site"><a class=skip-link href=#c>Skip to content</a>
        <header id=masthead class=site-header><p class=site-title><a href=/>Slow Kitchen</a>
        <p class=site-description>Notes from a small stove</header>
        <div id=primary class=content-area><main id=main class=site-main>
        <article class="post-412 post type-post status-publish hentry category-bread" {KEEP}>
        <header class=entry-header><h1 class=entry-title>Rye without a starter</h1></header>
        <div class=entry-content><p>My starter died in August, and I have not had the heart to
        begin another. This loaf gets its sourness from buttermilk instead.<h2>You need</h2>
        <ul><li>400 g rye flour<li>300 ml buttermilk<li>A spoon of treacle</ul>
        <p>Stir, rest overnight, and bake for seventy minutes. Do not cut it while it is warm.
        <div class="sharedaddy sd-sharing-enabled" {DROP}><h3>Share this:</h3>
        <ul><li><a href=/m>Mail</a><li><a href=/p>Print</a></ul></div></div></article>
        <nav class=post-navigation><a href=/1>Previous: Plum jam</a></nav>
        <div id=comments class=comments-area><h2>2 thoughts on this</h2><ol class=comment-list>
        <li><article class=comment-body><b>Ines</b> says:<p>Made it twice already, and the second
        time with caraway, which I would recommend to anyone.</article></ol></div></main></div>
        <aside id=secondary class=widget-area><h2>Archives</h2><a href=/a>May</a></aside>
        <footer id=colophon>Made with flour</footer></div>""",
    "manual": f"""<div class=related role=navigation><a href=i>index</a> | <a href=n>next</a></div>
        <div class=document><div class=bodywrapper><div class=body role=main {KEEP}>
        <section id=configuring-the-pump><h1>Configuring the pump</h1><p>The pump reads its
        settings once, when it starts. Change them only while it is stopped.
        <section id=search-paths><h2>Search paths</h2><p>It looks in the working folder first, and
        then in the folder of the user.<div class=highlight><pre>pump --config p.toml</pre></div>
        </section><section id=login-options><h2>Login options</h2><dl><dt>timeout<dd><p>Seconds to
        wait for the controller.</dl><div class="admonition note"><p class=admonition-title>Note
        <p>A timeout of zero waits for ever.</div></section></section></div></div>
        <div class=docsidebar role=navigation><h3>Contents</h3><ul><li><a href=#s>Search paths</a>
        </ul></div></div><div class=footer role=contentinfo>&copy; The pump makers.</div>""",
    "newspaper": f"""<div class=css-1x9><a href=/>The Ledger</a> <a href=/s>Subscribe</a></div>
        <div class=css-77a><p>Advertisement</div><main><article id=story {KEEP}><header>
        <h1 class=css-4k>Harbour dredging to start in spring</h1><p class=css-8s>The council voted
        seven to two after a long night.</header><section name=articleBody>
        <div class=css-col><p class=css-p>Work on the silted north channel will begin in April, the
        harbour master said on Tuesday, ending a dispute that has kept larger boats away for six
        years.<p class=css-p>It will cost about four million.</div>
        <div id=story-ad-1-wrapper {DROP}><p>Advertisement</div><div class=css-col>
        <p class=css-p>Oyster growers, who fear the mud will smother their beds, said that they
        would go to court.</div></section></article><div class=css-more><h2>More in Local</h2>
        <a href=/1><h3>School roof leaks again</h3></a><a href=/2><h3>Ferry times</h3></a></div>
        </main><footer><a href=/t>Terms</a></footer>""",
    "encyclopedia": f"""<div id=page-head><a href=/l>Log in</a></div><div id=content role=main>
        <h1 id=firstHeading {KEEP}>Lesser marsh wren</h1><div id=bodyContent>
        <div class=parser-output {KEEP}><p>The <b>lesser marsh wren</b> is a small
        <a href=/b>songbird</a> of coastal <a href=/r>reed beds</a>. It was first described in 1884.
        <div id=toc role=navigation {DROP}><h2>Contents</h2><ul><li><a href=#1>1 Diet</a>
        <li><a href=#2>2 Social behaviour</a></ul></div><h2><span id=Diet>Diet</span></h2>
        <p>It eats <a href=/m>midges</a> in summer and seeds in winter.
        <h2><span id=Social_behaviour>Social behaviour</span></h2><p>Pairs hold their territory
        all year, and sing against their neighbours at dawn.</div>
        <div id=catlinks><a href=/c>Categories</a>: <a href=/w>Wrens</a></div></div></div>
        <div id=panel><ul><li><a href=/>Main page</a><li><a href=/r>Random article</a></ul></div>
        <div id=footer><ul><li>This page was last edited on 3 March.</ul></div>""",
    "club": f"""<center><font size=6>Tarn Valley Ramblers</font></center>
        <table width=100%><tr><td width=150><a href=a.htm>Home</a><br><a href=b.htm>Walks</a><br>
        <a href=c.htm>Photos</a><td {KEEP}><h2>Report of the January walk</h2>
        Fourteen of us met at the quarry in thick fog, and went up by the old tramway.<br><br>
        The fog lifted at the top, as promised, and we could see as far as the estuary. Tea
        was taken at the usual place.</table><hr><center>You are visitor 10432</center>""",
    "shop": f"""<div class=announcement-bar><p>Free delivery on orders over 50</div>
        <header><a href=/>Knot &amp; Twine</a><nav><a href=/s>Shop</a> <a href=/j>Journal</a></nav>
        </header><main id=MainContent><article class=article-template {KEEP}>
        <h1>Caring for wool</h1>
        <div class="article-template__content rte"><p>Wool seldom needs washing. Hang it outside
        for a night, and most smells will be gone by morning.<blockquote>Cold water, and no
        wringing.</blockquote><p>When you must wash it, dry it flat on a towel.</div>
        <div class=article-template__back {DROP}><a href=/j>Back to the journal</a></div></article>
        <section class=newsletter><h2>Join our list</h2><p>Be the first to hear of new colours.
        </section></main><footer><p>Knot &amp; Twine, Mill Lane</footer>""",
    "utility classes": f"""<div class="flex justify-between p-4"><a href=/>kit.dev</a>
        <a href=/p>Posts</a></div><div class="mx-auto max-w-2xl"><div {KEEP}>
        <h1 class="text-3xl font-bold">Why my build took nine minutes</h1><div class="mt-8">
        <p>It was the icons. Four thousand of them were compiled on every change, though we use
        eleven.<pre><code><span class=comment>// before</span> import * as icons</code></pre>
        <p>Naming the eleven brought it down to twenty seconds.</div></div>
        <div class="mt-12 border-t"><p>Kit writes about slow software. <a href=/f>Follow Kit</a>.
        </div></div><div class="text-sm text-gray-500">Built by hand</div>""",
    "agency": f"""<div id=global-cookie-message><p>This site stores small files on your device.
        </div><header role=banner><a href=/>Rivers Office</a></header><ol class=breadcrumbs>
        <li><a href=/>Home</a><li>Permits</ol><main id=content><div class=grid-row>
        <div class=column-two-thirds {KEEP}><h1>Get a mooring permit</h1><p>You need a permit to
        keep a boat on the river for more than fourteen days.<h2 id=legal-limits>Limits</h2>
        <table><tr><th>Length<th>Fee<tr><td>Up to 6 metres<td>80<tr><td>Longer<td>140</table>
        <p>Apply at least a month ahead.</div><div class=column-one-third><h2>Related content</h2>
        <ul><li><a href=/1>Report a wreck</a><li><a href=/2>Lock opening times</a></ul></div></div>
        </main><div class=feedback><h2>Is this page useful?</h2><button>Yes</button></div>""",
    "no article": """<header><a href=/>The Ledger</a></header><nav><a href=/n>News</a></nav>
        <form><h2>Sign in</h2><label>Name <input></label><button>Go</button></form>
        <footer>&copy; The Ledger</footer>""",
    "German magazine": f"""<div id=kopf><a href=/>Landbote</a></div><ul id=navi>
        <li><a href=/p>Politik</a><li><a href=/k>Kultur</a></ul><div id=inhalt>
        <div class=beitrag {KEEP}><h1>Die letzte Mühle im Tal</h1><p>Seit vier Generationen mahlt
        die Familie hier Roggen, und noch immer treibt der Bach das Rad an.<p>Im Winter steht es
        manchmal still. Dann werden die Steine geschärft, was eine Woche dauert.</div>
        <div class=kommentare><h3>Leserbriefe</h3><div class=eintrag><b>Jo</b><p>Ein schöner
        Bericht, vielen Dank dafür.</div><div class=eintrag><b>Ute</b><p>Wir kaufen dort seit
        Jahren.</div></div></div><div id=fuss><a href=/i>Impressum</a></div>""",
}
