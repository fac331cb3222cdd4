"""Parameters of the reconciliation and of the spend review.

Every rule constant lives here, in one place, so a team can tune a run without
touching the jobs.  The defaults are the values the monitoring desk works with.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReconConfig:
    """Rules for matching aired spots to booked slots and labelling them."""

    # A matched spot is flagged shifted when it airs more than this many minutes
    # from its booked break (exactly this many is still on time).
    shift_minutes: int = 60
    # The broadcast day starts at this hour; earlier clock times belong to the
    # previous broadcast day and get 24 hours added to their minute.
    day_cutoff_hour: int = 6
    # Make-good settlement: a backlog entry this close (minutes) is a near make-good.
    make_good_near_minutes: int = 120
    # A far make-good is only accepted for spots airing between these broadcast
    # minutes (07:00 inclusive to midnight exclusive).
    make_good_far_from: int = 7 * 60
    make_good_far_to: int = 24 * 60
    # Alignment costs: unpaired airing, unpaired slot, soft distance limit, the
    # surcharge above it, the cost of pairing when a time is unknown, and the
    # prohibitive slot-skip cost used when there are at least as many airings.
    skip_airing_cost: int = 30
    skip_slot_cost: int = 30
    soft_match_limit: int = 180
    far_match_surcharge: int = 5000
    untimed_match_cost: int = 1800
    forced_slot_skip_cost: int = 10**12
    # Positional matching swap rules (minutes).
    swap_near: int = 5
    swap_first_far: int = 20
    swap_next_max: int = 20
    # Channels kept by the layout B monitoring.
    layout_b_channels: tuple = ("2M", "ALAOULA")
    # Channel keys every sheet-label vocabulary knows.
    base_channel_vocabulary: tuple = ("2M", "MBC5", "ALAOULA")


@dataclass(frozen=True)
class ReviewConfig:
    """Rules of the market spend review."""

    top_n: int = 15
    support_top_n: int = 12
    support_min_pct: float = 3.0
    # Known media codes in review order: outdoor, TV, radio, press, cinema.
    media_order: tuple = ("AF", "TV", "RD", "PR", "CN")
    # Stacking order of the media share chart.
    chart_media_order: tuple = ("AF", "PR", "RD", "TV", "CN")
    # Display names of the known media.
    media_names: dict = field(
        default_factory=lambda: {
            "AF": "Affichage (OOH)",
            "TV": "TV",
            "RD": "Radio",
            "PR": "Presse",
            "CN": "Cinéma",
        }
    )
    # French month labels, January to December.
    month_labels: tuple = (
        "Jan", "Fév", "Mar", "Avr", "Mai", "Juin",
        "Juil", "Août", "Sep", "Oct", "Nov", "Déc",
    )
    # Axis ceiling steps, as multiples of the maximum's power of ten.
    ceiling_steps: tuple = (1, 1.2, 1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 10, 12)
    ceiling_headroom: float = 1.1


RECON = ReconConfig()
REVIEW = ReviewConfig()
