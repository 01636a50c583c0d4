"""Synthetic HTML pages in common site layouts, each paired with its expected article text."""

import random

from tests.llm.corpora import prose

# {title} and {body} make up the article. All other placeholders are filled with boilerplate.
SEMANTIC_SITE_TEMPLATES = {
    "semantic": """<header><h1>{label}</h1><p>{line}</p><nav><ul>{links}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<footer>{line}</footer></article></main>
        <aside><h3>{label}</h3><p>{prose}</p></aside><footer>{line}</footer>""",
    "classes": """<div id=header><ul class=menu>{links}</ul></div><div id=wrap><div class=post><h1>{title}</h1>{body}
        </div><div id=comments><h3>{label}</h3><div class=comment-content><p>{prose}</p></div></div>
        <div id=sidebar><p>{prose}</p></div></div><div id=footer>{line}</div>""",
    "header in a post": """<div class=topbar>{links}</div><div class=post><header><h1>{title}</h1></header>
        <div class=entry-content>{body}</div></div><div class=footer>{line}</div>""",
    "title above the content": """<nav>{links}</nav><div><h1>{title}</h1><div class=article-body>{body}</div></div>
        <div class=newsletter><p>{line}</p></div><footer>{line}</footer>""",
    "wrapper named after its sidebar": """<nav>{links}</nav><div class="layout sidebar-right"><article><h1>{title}</h1>
        {body}</article><div class=sidebar><p>{prose}</p></div></div><footer>{line}</footer>""",
    "page builder": """<header>{links}</header><div class=builder-widget-wrap><div class=builder-widget>
        <div class=post-body><h1>{title}</h1>{body}</div></div><div class=builder-widget><ul>{links}</ul></div></div>
        <div>&copy; {line}</div>""",
    "form around all": """<form><div class=menu>{links}</div><div id=content><h1>{title}</h1>{body}</div>
        <div class=footer>{line}</div></form>""",
    "state of an article": """<nav>{links}</nav><article class="post comments-open"><h1>{title}</h1>{body}</article>
        <section class=comments><article><p>{prose}</p></article></section>""",
    "unclosed menu": """<div class=menu><ul>{links}</ul><article><h1>{title}</h1>{body}</article>
        <footer>{line}</footer>""",
    "more than the article in main": """<main><div>{line}</div><article><h1>{title}</h1>{body}</article>
        <section><h2>{label}</h2><div><b>{label}</b><p>{prose}</p></div><div><b>{label}</b><p>{line}</p></div></section>
        </main>""",
    "teasers": """<nav>{links}</nav><article><h1>{title}</h1>{body}</article><div><h2>{label}</h2>
        <article><h3><a>{line}</a></h3><p>{line}</p></article><article><h3><a>{line}</a></h3><p>{line}</p></article>
        </div>""",
    "joined names": """<div id=topnav>{links}</div><div class=cookiebar>{prose}</div><div id=maincontent>
        <h1>{title}</h1>{body}<div class=adbox>{line}</div></div><div class=commentlist><p>{prose}</p></div>
        <div class=sitefooter>{line}</div>""",
    "roles": """<div role=navigation><ul>{links}</ul></div><div role=main><section><h1>{title}</h1>{body}</section>
        </div><div role=contentinfo>{line}</div>""",
}
# In these layouts, markup alone doesn't distinguish all of the boilerplate from the article.
NON_SEMANTIC_SITE_TEMPLATES = {
    "table": """<table><tr><td colspan=2><b>{label}</b><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}
        <tr><td colspan=2>&copy; {line}</table>""",
    "meaningless names": """<div class=x1><div class=k2>{line} <a>{label}</a></div><div class=q7><ul>{links}</ul></div>
        <div class=z3><div class=m4><h1>{title}</h1>{body}</div><div class=v9><h3>{label}</h3>
        <div class=j1><span>{label}</span><p>{prose}</p></div><div class=j1><span>{label}</span><p>{prose}</p></div>
        </div></div><div class=w5><h4>{label}</h4><p>{prose}</p><ul>{links}</ul></div><div class=f8>{line}</div>""",
    "nameless sidebar first": """<div><ul>{links}</ul></div><div><div><h3>{label}</h3><p>{prose}</p></div>
        <div><h1>{title}</h1>{body}</div></div><div><p>{line}</p></div>""",
    "grid": """<div class=gdpr><p>{prose}</p></div><div class=masthead><a>{label}</a></div><div class=row>
        <div class=col-8><h1>{title}</h1>{body}</div><div class=col-4><h4>{label}</h4><ul>{links}</ul><p>{line}</p>
        </div></div><div class=bottom><p>{line}</p><ul>{links}</ul></div>""",
    "tagline as a heading": """<div id=page><div id=branding><h1><a>{label}</a></h1><h2>{line}</h2></div>
        <div id=primary><div class=hentry><h2 class=entry-title>{title}</h2><div class=entry-content>{body}</div></div>
        <ol class=commentlist><li><cite>{label}</cite><p>{prose}</p></li></ol></div><div id=colophon>{line}</div>""",
    "bare body": "<center>{links}</center><hr><h1>{title}</h1>{body}<hr><address>{line}</address>",
    "nameless replies": """<div><ul>{links}</ul></div><div><h2>{title}</h2>{body}</div><div><h3>{label}</h3><ul>
        <li><b>{label}</b><p>{prose}</p><li><b>{label}</b><p>{prose}</p><li><b>{label}</b><p>{line}</p></ul></div>
        <div>{line}</div>""",
}
SITE_TEMPLATES = SEMANTIC_SITE_TEMPLATES | NON_SEMANTIC_SITE_TEMPLATES


def render_site_page(site, seed):
    """Render a page from the site's template, and return its HTML and expected article text."""
    rng = random.Random(f"{site} {seed}")

    def random_text(min_words, max_words):
        return prose(rng.randint(min_words, max_words), rng.random())

    class TemplateValues(dict):
        def __missing__(self, key):
            if key == "links":
                return "".join(
                    f"<li><a href=/>{random_text(1, 2)}</a></li>"
                    for _ in range(rng.randint(3, 7))
                )
            return {
                "label": random_text(1, 3),
                "line": random_text(5, 12) + ".",
                "prose": random_text(15, 60) + ".",
            }[key]

    title = random_text(3, 10)
    blocks = [("p", random_text(25, 120) + ".") for _ in range(rng.randint(2, 8))]
    if rng.random() < 0.5:
        blocks.insert(rng.randrange(1, len(blocks)), ("h2", random_text(2, 6)))
    body = "".join(f"<{tag}>{content}</{tag}>" for tag, content in blocks)
    page = "<html><body>" + SITE_TEMPLATES[site].format_map(
        TemplateValues(title=title, body=body)
    )
    return page, "\n".join([title, *(content for _, content in blocks)])
