"""Hosts whose pages are unwanted as text, as globs by category.

``*`` stands for any text and ``^`` for an edge of a word, a dot or a hyphen,
so ``*^poker^*`` fits ``free-poker.net`` but not ``spokers.net``.  A host is
matched with a dot in front.  Words that harmless names also contain are
listed with their edges or in typical company only, and ``HARMLESS_HOSTS``
names the well-known exceptions.
"""

from __future__ import annotations

UNWANTED_HOSTS = {
    "advertising and tracking": (
        "*^ads^*", "*^adserver^*", "*^adservers^*", "*^adserv^*", "*^adservice^*", "*^adsystem^*", "*^adnetwork^*",
        "*^ad-network^*", "*^ad-server^*", "*^adclick*", "*^adtrack*", "*bannerads*", "*banner-ad^*", "*popads*", "*popunder*",
        "*pop-under*", "*clicktrack*", "*click-track*", "*^tracking-pixel*", "*doubleclick*", "*googlesyndication*",
        "*googleadservices*", "*google-analytics*", "*googletagmanager*", "*amazon-adsystem*", "*^adnxs^*", "*^criteo^*",
        "*^taboola^*", "*^outbrain^*", "*^pubmatic^*", "*^rubiconproject^*", "*^openx^*", "*^adform^*", "*^adroll^*",
        "*^scorecardresearch^*", "*^quantserve^*", "*^propellerads^*", "*^exoclick^*", "*^mgid^*", "*^revcontent^*",
    ),
    "gambling and betting": (
        "*casino*", "*^bet-*", "*-bet^*", "*.bet", "*^bets^*", "*^betting^*", "*onlinebetting*", "*sportsbetting*", "*sportbet*",
        "*^gambling^*", "*^gamble^*", "*onlinegambling*", "*^poker^*", "*onlinepoker*", "*pokerstars*", "*.poker", "*^roulette^*",
        "*^blackjack^*", "*^baccarat^*", "*^jackpot^*", "*^jackpots^*", "*^bingo^*", "*.bingo", "*^lotto^*", "*^togel^*",
        "*.slots.*", "*^slot-machine*", "*slotmachine*", "*online-slot*", "*onlineslot*", "*free-slots*", "*^slot-online*",
        "*^slot-gacor*", "*^judi^*", "*sportsbook*", "*^bookmaker^*", "*^bookmakers^*", "*^bookie^*", "*^bookies^*", "*bet365*",
        "*1xbet*", "*^betfair^*", "*^betway^*", "*^betfred^*", "*^unibet^*", "*^bwin^*", "*^sbobet*", "*^williamhill^*",
        "*^ladbrokes^*", "*^paddypower^*", "*^draftkings^*", "*^fanduel^*",
    ),
    "adult": (
        "*porn*", "*xxx*", "*^adult^*", "*.adult", "*^adults-only*", "*adultvideo*", "*adultdating*", "*adultchat*", "*adultcam*",
        "*adultfriendfinder*", "*^sex^*", "*.sex", "*^sexy^*", "*sexcam*", "*sexchat*", "*sexshop*", "*sexvideo*", "*livesex*",
        "*freesex*", "*^nude^*", "*^nudes^*", "*^erotic*", "*^erotik*", "*hentai*", "*^milf^*", "*^milfs^*", "*^fetish^*", "*^bdsm^*",
        "*camgirl*", "*cam-girl*", "*escort-girl*", "*escort-service*", "*-escorts^*", "*^escorts-*", "*x-rated*", "*^striptease^*",
        "*^swingers^*", "*^xvideos*", "*^xnxx*", "*^xhamster*", "*^redtube^*", "*^onlyfans^*", "*^chaturbate^*", "*^livejasmin^*",
        "*^stripchat^*", "*^bongacams^*", "*^brazzers^*", "*^playboy^*",
    ),
    "pharmacy": (
        "*-pills^*", "*^pills-*", "*diet-pill*", "*dietpill*", "*viagra*", "*^cialis*", "*levitra*", "*kamagra*", "*sildenafil*",
        "*tadalafil*", "*phentermine*", "*^xanax*", "*^valium*", "*^tramadol*", "*^oxycontin*", "*^ambien^*", "*^modafinil*",
        "*-meds^*", "*^meds-*", "*buy-steroids*", "*^steroids-*", "*online-pharmac*", "*onlinepharmac*", "*pharmacy-online*",
        "*pharmacyonline*", "*canadian-pharmac*", "*canadianpharmac*", "*canada-pharmac*", "*cheap-pharmac*", "*discount-pharmac*",
        "*^rx-pharmac*", "*pharmacy-rx*", "*^cheap-drugs*", "*no-prescription*", "*without-prescription*",
    ),
    "spam": (
        "*spam*", "*free-money*", "*easy-money*", "*make-money-fast*", "*get-rich*", "*earn-cash*", "*fast-cash*", "*quick-cash*",
        "*payday-loan*", "*paydayloan*", "*replica-watch*", "*replicawatch*", "*fake-watch*", "*replica-bags*", "*buy-followers*",
        "*buy-likes*", "*buy-backlinks*", "*buybacklinks*", "*link-farm*", "*linkfarm*", "*free-iphone*", "*free-gift-card*",
        "*free-giftcard*", "*claim-prize*", "*you-won^*", "*miracle-cure*", "*lose-weight-fast*", "*buy-essay*", "*^warez*",
        "*clickbait*", "*crypto-doubler*", "*double-your-*",
    ),
}

HARMLESS_HOSTS = (
    # Work against spam.
    "*antispam*", "*anti-spam*", "*nospam*", "*no-spam*", "*stopspam*", "*stop-spam*", "*spamhaus*", "*spamassassin*", "*spamcop*",
    # Learning, care and health.
    "*^adult-ed*", "*^adult-learn*", "*^adult-litera*", "*^adult-basic*", "*^adult-school*", "*^adult-college*", "*^adult-care*",
    "*^adult-day*", "*^adult-social*", "*^adult-support*", "*^adult-protect*", "*^adult-health*", "*^adult-medic*", "*^adult-nurs*",
    "*^adult-psych*", "*^adult-adhd*", "*^adult-autis*", "*young-adult*", "*older-adult*", "*^sex-ed^*", "*^sex-education*",
    "*^sex-therap*", "*same-sex*", "*^gambling-help*", "*^gambling-support*", "*^gambling-commission*", "*problem-gambling*",
    "*stop-gambling*",
    # Places and firms.
    "*pornic*", "*xxxlutz*",
)
