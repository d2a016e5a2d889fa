"""Allow or block URLs: by listed rules where one fits, by a trained model elsewhere.

The model is a logistic regression on hashed character n-grams of host and
path.  It is trained on a small labelled table of URLs, which the caller may
replace; training reads that table only, never the URLs to judge.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM = 4
BUCKETS = 1 << 14

#: Parts of host names and paths that stand for unwanted and for ordinary sites; invented, not a real block list.
BLOCKED_WORDS = (
    "casino", "casino-royal", "win-cash", "slots", "poker", "jackpot", "betting", "cheap-meds", "viagra", "porn", "xxx",
    "adult-cams", "hot-singles", "escorts", "payday-loans", "free-money", "replica-watches", "warez", "keygen", "torrent", "free-iphone",
    "win-prizes", "miracle-diet", "crypto-doubler", "click-here", "ads-server", "popup-ads",
    *"""
    online-casino live-casino casino-bonus vegas-slots free-slots slot-machine mega-jackpot jackpot-city video-poker poker-room
    poker-stars roulette blackjack baccarat bingo-bonus sports-betting betting-odds bet-now best-bets bookmaker lottery-winner lotto-win
    gambling high-roller free-spins online-pharmacy cheap-viagra buy-viagra cialis buy-cialis levitra xanax tramadol no-prescription
    diet-pills weight-loss-pills slimming-pills male-enhancement penis-enlarger testosterone-boost steroids-shop miracle-cure keto-miracle
    fat-burner free-porn porn-tube porn-videos hd-porn sex-tube sex-chat live-sex sex-cams free-sex sexy-girls hot-girls naked-girls
    nude-cams nude-pics live-cams webcam-girls cam-girls xxx-videos xxx-tube milf-videos hentai erotic-stories escort-service escort-girls
    hookup-tonight local-singles meet-singles adult-dating adult-videos sugar-daddy quick-loans instant-loans bad-credit-loans payday-cash
    fast-cash cash-advance easy-cash easy-money make-money-fast earn-money-online get-rich-quick free-cash debt-relief-now forex-signals
    forex-profit binary-options bitcoin-doubler free-bitcoin bitcoin-profit crypto-profit crypto-giveaway crypto-airdrop token-giveaway
    replica-bags replica-rolex fake-rolex fake-passport fake-diploma cheap-rolex cheap-jerseys luxury-replica outlet-handbags
    free-gift-card gift-card-generator win-iphone win-gift-card you-won claim-prize claim-your-prize prize-winner free-giveaway
    lucky-winner survey-rewards free-movies-download torrent-download free-torrents torrents-hub pirated-games cracked-software
    crack-download serial-keygen keygen-download warez-download nulled-scripts free-mp3-download watch-free-movies free-streaming-hd
    game-cheats-hack account-hack password-hack hack-tool free-robux ad-server ads-network ad-click ads-click click-ads banner-ads popup
    popunder pop-ads adserving track-click click-tracker pixel-tracker clickbait buy-followers buy-likes buy-backlinks backlinks-cheap
    seo-backlinks link-exchange link-building spam-links spammer bulk-email email-blaster traffic-bot free-traffic malware trojan-download
    virus-alert your-pc-infected free-antivirus-download phishing verify-account-now account-verify-login secure-login-update
    doorway-pages parked-domain psychic-love love-spells
    casino-online grand-casino mobile-casino casino-slots casino-spins new-casinos casino-vip lucky-casino slots-online slot-games
    jackpot-slots poker-bonus online-poker betting-tips live-betting bet-bonus sportsbook-bonus lottery-jackpot online-gambling
    pills-online cheap-pills viagra-online generic-viagra cialis-online meds-online discount-meds porn-pics amateur-porn porn-movies
    sex-videos sex-dating adult-chat xxx-movies nude-girls escorts-online loans-online no-credit-check-loans cash-loans payday-advance
    bitcoin-giveaway replica-shoes replica-handbags torrent-movies warez-forum cracked-games serial-crack free-iphone-giveaway prize-claim
    free-prizes ad-tracker ads-tracking popups spam-mailer
    """.split(),
)
ALLOWED_WORDS = (
    "news", "library", "university", "museum", "weather", "recipes", "docs", "blog", "forum", "shop", "travel", "science", "history", "music",
    "health", "garden", "school", "local", "maps", "archive", "research", "community", "books", "kitchen", "sports", "theatre", "photos", "support",
    "education", "station", "national", "information", "translation", "nutrition", "foundation", "heritage", "engineering", 
    "housing", "learning", "reading", "planning", "method", 
    "river", "forest", "mountain", "village", "market", "hospital", "transport", "energy", "water", "culture", "language", "nature", "parliament",
    "council", "events", "agenda", "letters", "journal", "review", "gazette", "tribune", "times", "post", "radio", "cinema", "orchestra", "gallery",
    "botany", "physics", "chemistry", "biology", "geology", "maths", "law", "economy", "statistics", "census", "genealogy", "astronomy",
    *"""
    newsroom daily-news local-news city-library public-library state-university medical-school high-school primary-school art-museum
    weather-forecast family-recipes soup-recipes developer-docs api-docs travel-guide science-magazine world-history classical-music
    folk-music public-health health-clinic rose-garden botanical-garden street-maps photo-archive web-archive cancer-research
    community-centre childrens-books bookshop second-hand-books kitchen-design water-sports sports-club football-club tennis cricket
    cycling running swimming theatre-royal film-festival customer-support help-desk adult-education evening-classes fire-station
    railway-station national-park city-council town-hall county-court translation-service nutrition-advice charity heritage-trust
    civil-engineering software download-centre open-source linux python-packages database-manual hardware electronics camera-review
    photography web-design graphic-design architecture furniture carpentry plumbing electrician gardening-tips farm-shop dairy-farm
    organic-farm farmers-market bakery coffee tea-house restaurant pizza wine-cellar brewery cheese hotel guest-house campsite hiking
    climbing sailing fishing bird-watching animal-shelter veterinary dog-training cats horses aquarium zoo wildlife climate ocean-science
    solar-energy wind-power recycling environment agriculture forestry chemistry-lab physics-department mathematics alphabet dictionary
    encyclopedia grammar spelling poetry novels short-stories publisher newspaper magazine podcast television documentary opera ballet
    dance-school choir jazz guitar piano-lessons violin painting sculpture pottery knitting sewing quilting craft-fair toys board-games
    chess puzzle-corner card-games video-games game-reviews bank credit-union home-loans savings insurance pension tax-office accounting
    invoice payroll jobs careers recruitment trade-union chamber-of-commerce startup business-school economics stock-exchange currency
    real-estate property apartments moving-house airport airlines bus-timetable bicycle car-repair motorway driving-school tyre-service
    logistics shipping post-office parcel-tracking courier pharmacy dentist doctor nursing-home optician physiotherapy mental-health
    pregnancy parenting kindergarten childcare teachers students-union scholarship exam-results online-courses tutorials lecture-notes
    thesis conference proceedings citation laboratory telescope space-agency satellite robotics statistics-office election ministry
    embassy immigration police emergency red-cross volunteers church parish mosque synagogue temple cemetery archaeology castle monument
    old-town tourism beach island lake valley essex sussex middlesex login account secure-mail email-client calendar clickable-map links
    bookmarks address-book advertising-museum free-software free-university win-win-negotiation cash-register money-museum
    prize-giving-day better-homes alphabetical-index
    free-library free-concerts free-lectures free-fonts free-school-meals online-library online-university online-dictionary
    online-banking online-maps online-museum live-music live-concert live-weather live-scores nature-videos science-videos history-videos
    school-videos cash-machine cashmere student-loans museum-loans library-loans game-design games-museum sports-results betty-bakery
    alphabets tablets-review vitamins medicine meditation camera-club camping cambridge campus adult-learning adult-literacy adult-choir
    singles-tennis chat-with-experts link-road download-manuals movie-reviews movies-archive film-archive bag-maker shoes-repair
    watchmaker watches-museum antique-clocks jersey-island handbook handicraft gift-shop gift-ideas prize-novels book-prize
    winner-of-the-year winter-sports window-cleaning password-manager account-services tracking-birds traffic-report traffic-news advent
    adventure advocate administration server-hosting network-rail email-help security privacy health-survey surveying land-survey farming
    token-ring crypto-history replica-ships theatre-tickets tickets tour-operator torrential-rain serial-drama generator-hire
    """.split(),
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table (url, blocked): each word as a host's name, as a subdomain and in a path."""
    words = [(w, 1.0) for w in BLOCKED_WORDS] + [(w, 0.0) for w in ALLOWED_WORDS]
    places = F.array(*[F.concat(F.lit(a), F.col("word"), F.lit(b)) for a, b in (
        ("https://", ".example.com/en/1"), ("http://www.", ".example.org/fr/20.html"), ("https://m.", ".example.net/de/300?page=2"),
        ("https://example.org/es/", "/"))])
    return spark.createDataFrame(words, "word string, blocked double").select(F.explode(places).alias("url"), "blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` ("host/path": verdict) that fits, or nulls.

    A rule fits its host and every subdomain, where the path starts with the
    rule's.  The rules become one expression, so they should be few.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest ends up outermost and is asked first
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``features``: the hashed n-grams of (host, path), told apart by where they come from."""
    grams = lambda name: F.transform(F.regexp_extract_all(F.concat(F.lit("^"), F.col(name), F.lit("$")), F.lit(rf"(?s)(?=(.{{{NGRAM}}}))"), F.lit(1)),
                                     lambda gram: F.concat(F.lit(f"{name} "), gram))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(
        urls.withColumn("grams", F.concat(grams("host"), grams("path"))))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on (url, blocked), blocked being 1.0 or 0.0; rows with nulls are left out."""
    host, path = host_and_path(F.col("url"))
    known = with_features(labelled.dropna(subset=["url", "blocked"]).select(host.alias("host"), path.alias("path"), "blocked"))
    return LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50).fit(known.select("features", "blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict on every URL: page_id, host, path, rule, verdict ("allow" or "block"), block_probability.

    One row per input row.  The longest fitting rule decides; without one the
    model does, from a probability of one half on.  A URL that is null, empty
    or has no ``://`` has empty host and path and is judged by the model.
    Repeated rows and null ids stay; other columns are ignored.
    """
    model = train(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    scored = model.transform(with_features(urls)).withColumn("block_probability", vector_to_array("probability")[1])
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"), "block_probability")
