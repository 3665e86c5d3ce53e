"""Rankings by loan count. Loans are pre-aggregated to one row per book, so popular books do not skew joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import author_name, normalize_text
from lendlake.operators.frames import top_per_group
from lendlake.tables import Tables


def loans_per_book(tables: Tables) -> DataFrame:
    return tables.borrowings.groupBy("book_id").agg(
        F.count("*").alias("times_borrowed")
    )


def _borrowed_books(tables: Tables) -> DataFrame:
    return loans_per_book(tables).join(tables.books, "book_id")


def most_borrowed_titles(tables: Tables) -> DataFrame:
    """Rank borrowed titles by descending loan count. Books with the same title are grouped regardless of author."""
    return (
        _borrowed_books(tables)
        .groupBy(normalize_text("title").alias("title_key"))
        .agg(
            F.min("title").alias("title"),
            F.sum("times_borrowed").alias("times_borrowed"),
        )
        .select("title", "times_borrowed")
        .orderBy(F.desc("times_borrowed"), "title")
    )


def popular_books(tables: Tables) -> DataFrame:
    """Rank borrowed (title, author) pairs by descending loan count. Editions by the same author are grouped."""
    return (
        _borrowed_books(tables)
        .join(tables.authors, "author_id")
        .groupBy(
            *[
                normalize_text(name).alias(f"{name}_key")
                for name in ("title", "first_name", "last_name")
            ]
        )
        .agg(
            F.min("title").alias("title"),
            F.min(author_name()).alias("author"),
            F.sum("times_borrowed").alias("times_borrowed"),
        )
        .select("title", "author", "times_borrowed")
        .orderBy(F.desc("times_borrowed"), "title", "author")
    )


def top_books_per_category(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most borrowed books per category, with their share of the category's loans."""
    borrowed_books = _borrowed_books(tables)
    category_totals = borrowed_books.groupBy("category_id").agg(
        F.sum("times_borrowed").alias("category_loans")
    )
    top_books = top_per_group(
        borrowed_books,
        ["category_id"],
        [F.desc("times_borrowed"), "book_id"],
        top_n,
        "book_rank",
    )
    share = (F.col("times_borrowed") / F.col("category_loans")).alias("loan_share")
    return (
        top_books.join(category_totals, "category_id")
        .join(tables.categories, "category_id")
        .select(
            "category_id",
            "category_name",
            "book_rank",
            "book_id",
            "title",
            "times_borrowed",
            share,
        )
    )
