"""Writers of small gzipped input files for tests."""

from __future__ import annotations

import gzip
import os


def write_gz(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return path


def citation_xml(records: list[str]) -> str:
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n<PubmedArticleSet>\n' + "\n".join(records) + "\n</PubmedArticleSet>\n"
    )


def article(pmid: int | None, headings: list[tuple] | None, version: int = 1) -> str:
    """One record; headings are (descriptor, major_topic) with None meaning absent."""
    pm = "" if pmid is None else f'<PMID Version="{version}">{pmid}</PMID>'
    if headings is None:
        return f"<PubmedArticle><MedlineCitation>{pm}</MedlineCitation></PubmedArticle>"
    hs = []
    for d, m in headings:
        attrs = ("" if d is None else f' UI="{d}"') + ("" if m is None else f' MajorTopicYN="{m}"')
        hs.append(f"<MeshHeading><DescriptorName{attrs}>name</DescriptorName></MeshHeading>")
    return (
        f"<PubmedArticle><MedlineCitation>{pm}<MeshHeadingList>{''.join(hs)}</MeshHeadingList>"
        "</MedlineCitation></PubmedArticle>"
    )
