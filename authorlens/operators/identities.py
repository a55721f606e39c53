"""Bring the spellings of one person's name together, typing errors included.

Names one edit apart are found by keys that they share: the name without one
letter, for each of its letters, and the name with two neighbouring letters in
order. Equal keys mean exactly one edit, so no two names are ever compared.
Short numbers first rule out the names that none comes near, which are nearly all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authorlens.functions.text import author_normal_form
from authorlens.operators.graphs import connected
from authorlens.operators.joins import split_skew
from authorlens.sources.sinks import stored

LEAST_LENGTH = 8    # shorter names are one edit apart by chance


def _digits(form: Column) -> Column:
    """Numbers tell people apart, so they must be equal."""
    return F.regexp_replace(form, r"\P{Nd}+", "")


def _edit_keys(form: Column) -> Column:
    """Keys of a name. Of names with one key, each is an edit away from any that has it as ``central``.

    A letter replaced: all names with the same rest around the same place. A
    letter more: the names that give another name, the central one, without
    it. Two letters swapped: the same name once they are in order.
    """
    length = F.length(form)
    upto = lambda i: F.substring(form, F.lit(1), i)
    after = lambda i: F.substring(form, i + 1, length)
    letter = lambda i: F.substring(form, i, F.lit(1))
    digits = _digits(form)
    key = lambda central, *parts: F.struct(F.md5(F.concat(digits, F.lit("\n"), *parts)).alias("key"), F.lit(central).alias("central"))
    places = F.sequence(F.lit(1), length)
    swaps = F.filter(F.sequence(F.lit(1), length - 1), lambda i: letter(i) != letter(i + 1))
    return F.array_distinct(F.concat(
        F.transform(places, lambda i: key(True, F.lit("replaced "), i.cast("string"), F.lit(" "), upto(i - 1), after(i))),
        F.transform(places, lambda i: key(False, F.lit("more "), upto(i - 1), after(i))),
        F.array(key(True, F.lit("more "), form)),
        F.transform(swaps, lambda i: key(True, F.lit("swapped "), i.cast("string"), F.lit(" "), upto(i - 1),
                                         F.least(letter(i), letter(i + 1)), F.greatest(letter(i), letter(i + 1)), after(i + 1)))))


def with_near_ones(names: DataFrame) -> DataFrame:
    """The names that may be one edit from another, and all that are.

    Two such names are equal once a letter is taken from one or both of them.
    Only numbers made from names are grouped. Two names with one number would
    add names here, and lose none.
    """
    form, own = F.col("normal_form"), F.xxhash64("normal_form")
    without = F.transform(F.sequence(F.lit(0), F.length(form)), lambda i: F.xxhash64(
        _digits(form), F.when(i == 0, form).otherwise(F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))))
    met = names.select(own.alias("own"), F.explode(F.array_distinct(without)).alias("key")).groupBy("key").agg(F.collect_list("own").alias("met"))
    near = met.filter(F.size("met") > 1).select(F.explode("met").alias("own")).distinct()
    return names.withColumn("own", own).join(near, "own", "left_semi").drop("own")


def linked_names(commits: DataFrame, spelled: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs ``a``, ``b`` that link all names one edit apart with equal digits and a common repository.

    ``spelled`` has the ``normal_form`` of every ``author``. Names with one key in
    one repository are all linked to one of them, not to each other.
    """
    names = with_near_ones(spelled.filter(F.length("normal_form") >= least_length).select("normal_form").distinct())
    keyed = names.select("normal_form", F.inline(_edit_keys(F.col("normal_form"))))
    # distinct names that differ in one letter: as many as there are letters and places, however many rows
    shared = stored(keyed.groupBy("key").agg(F.collect_list(F.struct("normal_form", "central")).alias("names"))
                    .filter(F.size("names") > 1).filter(F.exists("names", lambda n: n["central"]))
                    .select("key", F.inline("names")))
    # only these names' repositories matter
    authors = stored(spelled.select("author", "normal_form").join(shared, "normal_form", "left_semi"))
    rows = commits.filter("repo is not null").select(F.col("Author").alias("author"), "repo")
    used = split_skew(rows, authors, "author").select("normal_form", "repo").distinct()
    places = split_skew(used, shared, "normal_form")
    hub = F.min(F.struct((~F.col("central")).alias("outer"), F.col("normal_form").alias("name")))
    stars = places.groupBy("key", "repo").agg(hub.alias("hub"), F.collect_list("normal_form").alias("names")).filter("size(names) > 1 and not hub.outer")
    return stars.select(F.col("hub.name").alias("a"), F.explode("names").alias("b")).filter("a <> b").distinct()


def author_identities(commits: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """The person behind every spelling of an author's name.

    Spellings that differ in case, blanks or Unicode form are one name. Names
    of ``least_length`` and more letters that are one edit apart (a letter more,
    less or replaced, or two neighbours swapped), have the same digits and work
    on a common repository are one person, and so are names linked through
    others. ``person`` is the name with most commit rows, then the least;
    ``spellings`` counts those of the person. Names without letters are left out.
    """
    counted = commits.filter("Author is not null").groupBy(F.col("Author").alias("author")).agg(F.count("*").alias("n"))
    spelled = stored(counted.withColumn("normal_form", author_normal_form(F.col("author"))).filter("normal_form <> ''"))
    groups = connected(linked_names(commits, spelled, least_length))
    forms = spelled.groupBy("normal_form").agg(F.sum("n").alias("n"), F.count("*").alias("spellings"))
    forms = forms.join(groups.withColumnRenamed("a", "normal_form"), "normal_form", "left").withColumn("low", F.coalesce("low", "normal_form"))
    people = forms.groupBy("low").agg(F.min(F.struct((-F.col("n")).alias("fewer"), "normal_form")).alias("first"), F.sum("spellings").alias("spellings"))
    named = forms.select("normal_form", "low").join(people, "low").select("normal_form", F.col("first.normal_form").alias("person"), "spellings")
    return spelled.select("author", "normal_form").join(named, "normal_form").select("author", "normal_form", "person", "spellings")
