"""Extract CRF features from each leaf block's ancestors, text and position in the page."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from barscreen.llm.crf import Chain
from barscreen.llm.html_blocks import (
    CONTENT_MASK,
    REGIONS,
    ROLE_BITS,
    ROLES,
    BOILERPLATE_MASK,
    Page,
)

_FIRST, _SAME_GROUP, _SAME_PART, _ELSEWHERE = EDGES = range(4)
_LENGTH_BIN_EDGES = (12, 30, 80, 200, 400)
_RATIO_BIN_EDGES = (0.05, 0.2, 0.5, 0.8)
_NUM_RAW_FEATURES = 15


def extract_features(pages: Sequence[Page]) -> Chain:
    """Return the block features of all pages, concatenated into a single chain."""
    raw_features = (
        np.array([row for page in pages for row in _extract_raw_features(page)])
        .reshape(-1, _NUM_RAW_FEATURES)
        .T
    )
    edges, roles, region = raw_features[:3].astype(np.int64)
    length, link_density, group_text_ratio, ends_sentence, *flags = raw_features[3:]
    features = [
        np.ones(len(edges), bool),
        roles[:, None] >> np.arange(len(ROLES)) & 1 > 0,
        region[:, None] >> np.arange(len(REGIONS)) & 1 > 0,
        roles & BOILERPLATE_MASK > 0,
        in_plain_article(roles),
        length[:, None] >= _LENGTH_BIN_EDGES,
        link_density[:, None] >= _RATIO_BIN_EDGES,
        (link_density >= _RATIO_BIN_EDGES[-1]) & (ends_sentence == 0),
        group_text_ratio[:, None] >= _RATIO_BIN_EDGES,
        *(flag > 0 for flag in (ends_sentence, *flags)),
    ]
    return Chain(np.column_stack(features), edges)


def block_roles(page: Page) -> list[int]:
    """Return each block's role bitmask, excluding boilerplate roles of the article's wrappers."""
    elements = [block.element for block in page.blocks]
    headline_roles = [
        e.roles
        for e in elements
        if e.roles & ROLE_BITS["headline"] and e.roles & CONTENT_MASK
    ]
    wrapper_roles = min((mask & BOILERPLATE_MASK for mask in headline_roles), default=0)
    roles = [
        e.roles & ~wrapper_roles | e.region * (not e.roles & ROLE_BITS["headline"])
        for e in elements
    ]
    # Some frameworks wrap the entire page in a single form.
    form_text_length = sum(
        len(block.text)
        for block in page.blocks
        if block.element.roles & ROLE_BITS["form"]
    )
    if (
        form_text_length > 0.9 * sum(len(block.text) for block in page.blocks)
        and len(set(roles)) > 2
    ):
        return [mask & ~ROLE_BITS["form"] for mask in roles]
    return roles


def in_plain_article(roles: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks that are inside an article and have no boilerplate role."""
    return (roles & ROLE_BITS["article"] > 0) & (roles & BOILERPLATE_MASK == 0)


def _extract_raw_features(page: Page) -> Iterator[tuple]:
    role_masks = block_roles(page)
    groups = _find_shared_containers(page)
    text_lengths = Counter()
    headline_groups = []
    content_roles = 0
    for block, roles, group in zip(page.blocks, role_masks, groups):
        if not roles & BOILERPLATE_MASK:
            text_lengths[group] += len(block.text) * (1 - block.link_share)
            content_roles |= roles & CONTENT_MASK
            if roles & ROLE_BITS["headline"]:
                headline_groups.append(group)
    total_length = text_lengths.total() or 1
    largest_group = max(text_lengths, key=text_lengths.get, default=None)
    in_largest = _mark_descendants(page, largest_group)
    under_headline = _mark_descendants(
        page, max(reversed(headline_groups), key=text_lengths.get, default=None)
    )
    primary_role = content_roles & ROLE_BITS["article"] or content_roles

    prev_section = prev_group = None
    for block, roles, group in zip(page.blocks, role_masks, groups):
        text = block.text
        region = block.element.region & roles
        section = (region, in_largest[group], under_headline[group])
        if section == prev_section:
            edge = _SAME_GROUP if group == prev_group else _SAME_PART
        else:
            edge = _ELSEWHERE if prev_section else _FIRST
        prev_section, prev_group = section, group
        text_stats = (
            len(text),
            block.link_share,
            text_lengths[group] / total_length,
            text[-1] in ".!?。",
        )
        inside_flags = (
            group == largest_group,
            in_largest[group],
            under_headline[group],
        )
        if roles & BOILERPLATE_MASK:
            inside_flags = (False,) * len(inside_flags)
        outside_flags = (
            primary_role and not roles & primary_role,
            bool(headline_groups) and not under_headline[group],
        )
        is_wrapped = group != block.element.container
        extra_flags = (
            page.title.startswith(text),
            is_wrapped,
            is_wrapped and not in_largest[group],
        )
        yield edge, roles, region, *text_stats, *inside_flags, *outside_flags, *extra_flags


def _find_shared_containers(page: Page) -> list[int]:
    """Return each block's nearest ancestor container that also contains another block."""
    block_counts = Counter(block.element.container for block in page.blocks)
    for container in range(len(page.parents) - 1, 0, -1):
        block_counts[page.parents[container]] += block_counts[container]
    nearest = [0]
    for container, parent in enumerate(page.parents[1:], start=1):
        nearest.append(container if block_counts[container] > 1 else nearest[parent])
    return [nearest[block.element.container] for block in page.blocks]


def _mark_descendants(page: Page, root: int | None) -> list[bool]:
    in_subtree = [False] * len(page.parents)
    for container, parent in enumerate(page.parents):
        in_subtree[container] = container == root or in_subtree[parent]
    return in_subtree
