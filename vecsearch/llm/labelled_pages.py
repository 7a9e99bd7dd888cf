"""Made-up web pages whose main text is marked, to learn what surrounds articles.

Elements with a ``data-main`` attribute hold the main text, except where an inner element has
``data-rest``. The pages cover common layouts: semantic tags, class names only, comments under
the article, notices and forms around or inside it.
"""

_WORDS = "the harbour was quiet in the morning and small boats waited for the tide to turn while people talked"
_P = f"<p>{_WORDS}.</p>"
_Q = f"<p>{_WORDS} <a href='/t'>tide tables</a> <b>{_WORDS}</b>.</p>"
_LINKS = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"

LABELLED_PAGES = [
    f"<html><head><title>Harbour</title></head><body><header class='site-header'><a href='/'>Home</a> Daily paper</header><nav>{_LINKS}</nav>"
    f"<article data-main><h1>The harbour</h1>{_P * 3}{_Q}<aside data-rest class='related'><p>Read also this story about ships</p></aside>{_P * 2}</article>"
    f"<footer><p>Copyright all rights reserved contact imprint</p></footer></body></html>",
    f"<body><div id='menu' class='menu'>{_LINKS}</div><div class='cookie notice banner'><p>We use cookies to improve this site</p></div>"
    f"<div id='content' class='content main' data-main><h2>Boats</h2>{_P * 2}{_Q}<blockquote>{_P}</blockquote><ul><li>{_WORDS}</li><li>{_WORDS}</li></ul>{_P}</div>"
    f"<div class='sidebar'>{_LINKS}<p>Most read stories of this week in our paper</p></div><div class='footer'>Copyright</div></body>",
    f"<body><nav role='navigation'>{_LINKS}</nav><main><div class='ad advert sponsored'>Buy new boats now at half price today</div>"
    f"<section class='post entry article' data-main><h1>Tides</h1><p>{_WORDS} <a href='/t'>tide tables</a> {_WORDS}.</p>{_P * 3}<aside data-rest class='related links'><p>More about tides</p></aside>{_P}</section>"
    f"<form><label>Your email</label><button>Subscribe to the newsletter</button></form>"
    f"<section id='comments' class='comments'><div class='comment'><p>I liked this text very much thank you for it</p></div><div class='comment'><p>{_WORDS}</p></div></section></main>"
    f"<footer>{_LINKS}</footer></body>",
    f"<body><table class='header'><tr><td><a href='/'>Home</a></td></tr></table><div class='text story body' data-main>{_P * 5}<table><tr><td>{_WORDS}</td></tr></table>"
    f"<div data-rest class='share social'><a href='/s'>Share this</a> <a href='/s'>Send this</a></div>{_P}</div><div class='promo ad'><p>{_WORDS}</p></div></body>",
    f"<body><div class='ad'>{_WORDS}</div><article data-main><h1>{_WORDS}</h1><p><b>{_WORDS}<br><p>{_WORDS}</article><footer>&copy; paper {_WORDS}</footer>",
    f"<body><header><h1>Weekly paper</h1></header><main data-main><h1>Nets</h1>{_P * 2}{_Q}<figure><figcaption>{_WORDS}</figcaption></figure><aside data-rest class='box'><p>{_WORDS}</p></aside><pre>{_WORDS}</pre></main>"
    f"<aside class='widget newsletter subscribe'><p>{_WORDS}</p></aside><div class='modal popup notice alert'>{_WORDS}</div><footer><p>{_WORDS}</p></footer></body>",
    f"<body><header><nav>{_LINKS}</nav></header><main><article class='article' data-main><h1>Sails</h1>{_P * 2}{_Q * 2}</article>"
    f"<form class='search'><label>Search this site</label><input name='q'></form><div class='newsletter'><form><p>Leave your address for our weekly letter</p></form></div>"
    f"<section class='comments'><h2>Comments</h2><ul><li class='comment'><p>{_WORDS}</p></li><li class='comment'><p>Well said</p></li></ul></section></main></body>",
]
