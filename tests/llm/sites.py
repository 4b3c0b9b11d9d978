"""Hand-written site templates, held out from the layouts that the extractor is trained on.

All pages, including their ads and reader comments, are synthetic test data.
"""

import random

TEMPLATES = {
    "blog": """<body class="single single-post comments-open"><a class=skip-link href=#c>{few}</a><div id=page>
        <header class=site-header><p class=site-title>{link}</p><nav>{menu}</nav></header><div class=site-content><main>
        <article class="post type-post tag-social"><header class=entry-header><h1 class=entry-title>{title}</h1>
        <div class=entry-meta>{few} {link}</div></header><div class=entry-content>{body}</div>
        <footer class=entry-footer>{few} {link}</footer></article><div class=comments-area><h2>{few}</h2>
        <ol class=commentlist><li><article><footer>{few}</footer><div><p>{prose}</p></div></article>
        <li><article><div><p>{prose}</p></div></article></ol></div></main><aside><p>{prose}</p></aside></div></div>""",
    "news": """<body><div role=dialog><p>{prose}</p><button>OK</button></div><header><h1>{few}</h1>{menu}</header>
        <main><article><header><h1>{title}</h1><p>{few}</p></header>{body}<aside><p>{prose}</p></aside>{more}</article>
        <section class=more-stories><article><h2>{link}</h2><p>{few}</p></article><article><h2>{link}</h2><p>{few}</p>
        </article></section></main><footer><p>{prose}</p></footer>""",
    "joined names": """<body><div id=topnav>{menu}</div><div id=cookiebar>{prose}</div><div id=maincontent>
        <h1>{title}</h1>{body}<div class=adbox>{prose}</div>{more}</div><div id=rightsidebar><p>{prose}</p></div>
        <div id=usercomments><p>{prose}</p><p>{prose}</p><p>{prose}</p></div><div id=sitefooter>{prose}</div>""",
    "inline adverts": """<body><nav>{menu}</nav><article><h1>{title}</h1>{body}<ins class=adsbygoogle>{few}</ins>{more}
        <span class=sponsored><span>{few}</span> {prose}</span></article><footer>{few}</footer>""",
    "roles": """<body><div role=banner>{few}</div><div role=navigation>{menu}</div><div role=main><h1>{title}</h1>{body}
        <div aria-label=Advertisement><p>{prose}</p></div>{more}</div><div role=complementary><p>{prose}</p></div>
        <div aria-label="Reader comments"><p>{prose}</p><p>{prose}</p></div><div role=contentinfo>{few}</div>""",
    "table": """<body><table><tr><td colspan=2 class=header>{few}</td></tr><tr><td class=menu>{menu}</td><td>
        <h1>{title}</h1>{body}</td></tr><tr><td colspan=2 class=footer>{prose}</td></tr></table>""",
    "nameless": """<body><div class=x1>{menu}</div><div class=x2><div class=x3><h1>{title}</h1>{body}{more}</div>
        <div class=x4><h3>{few}</h3>{menu}</div></div><div class=x5>{few} {link} {link}</div>""",
    "comments inside": """<body><nav>{menu}</nav><article><h1>{title}</h1><div class=share-buttons>{link} {link}</div>
        {body}<form><label>{prose}</label><input></form>{more}<section class=comments><h2>{few}</h2>
        <div><p>{prose}</p><p>{prose}</p></div><div><p>{prose}</p></div></section></article>""",
    "split body": """<body><div class=navbar>{menu}</div><div class=container><div class=row><div class=col-8>
        <h1>{title}</h1><div class=story-body>{body}</div><div class=promo-box><p>{prose}</p></div>
        <div class=story-body>{more}</div></div><div class="col-4 sidebar"><p>{prose}</p><p>{prose}</p></div></div>""",
    "state classes": """<body class="menu-closed has-ads"><div class="layout has-sidebar"><nav>{menu}</nav>
        <article class="story has-comments no-ads"><h1>{title}</h1>{body}</article><aside><p>{prose}</p></aside></div>
        <footer>{prose}</footer>""",
    "main only": """<body><header>{few}</header><main><div class=breadcrumbs>{link} {link}</div><h1>{title}</h1>{body}
        <div class=notice>{prose}</div>{more}<div id=comments><div class=c><p>{prose}</p></div></div></main>""",
    "custom elements": """<body><app-root><app-header>{few}{menu}</app-header><cookie-banner><p>{prose}</p>
        </cookie-banner><app-page><h1>{title}</h1>{body}</app-page><app-footer><p>{prose}</p></app-footer>""",
    "sections": """<body><main><article><div class=article-header><h1>{title}</h1></div><div class=article-body>
        <section>{body}</section><div class=ad-container><div class=ad-content><p>{prose}</p></div></div>
        <section>{more}</section></div></article><section id=responses><article class=comment>
        <div class=comment-content><p>{prose}</p><p>{prose}</p></div></article></section></main>""",
    "misleading wrappers": """<body><div class=content-sidebar-wrap><div class="main-column sidebar-right">
        <h1>{title}</h1>{body}{more}</div><div class=sidebar>{menu}<p>{prose}</p></div></div>""",
}


def generate_site_page(template: str, seed: int) -> tuple[str, str]:
    """Render the template with random text, and return the page HTML and its expected main text."""
    rng = random.Random(seed)

    def generate_sentence(word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            word + rng.choice(",.         ").strip()
            for _ in range(rng.randint(min_words, max_words))
        )

    def generate_paragraphs() -> list[str]:
        return [
            generate_sentence("story", *rng.choice([(1, 5), (10, 60), (30, 120)]))
            for _ in range(rng.randint(2, 6))
        ]

    title = generate_sentence("title", 2, 9)
    body = generate_paragraphs()
    more = generate_paragraphs() if "{more}" in template else []
    link = f"<a href=/x>{generate_sentence('link', 1, 3)}</a>"
    page = template.format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in body),
        more="".join(f"<p>{text}</p>" for text in more),
        link=link,
        menu=f"<ul>{f'<li>{link}</li>' * rng.randint(3, 7)}</ul>",
        few=generate_sentence("other", 2, 6),
        prose=generate_sentence("other", 10, 70),
    )
    return page, " ".join([title, *body, *more])
