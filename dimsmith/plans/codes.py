"""Business codes of the operational system, as configuration.

The values are the code ids the source system uses; they must match the data.
Override a field with ``dataclasses.replace`` to run against another export.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseCodes:
    # Invitation status that counts as a referral.
    referral_invitation_status: int = 10751
    # Notification topic flags and their ntf_topic_id, in output column order.
    topic_flags: tuple = (
        ("is_marketing", 10000),
        ("is_referral_t", 30000),
        ("is_cc_expire", 70000),
        ("is_usage_75", 110000),
        ("is_usage_90", 110001),
        ("is_usage_100", 110002),
        ("is_transaction_confirmation", 50000),
        ("is_roaming_zone_change", 90000),
        ("is_fair_data", 40000),
    )
    # Application user statuses (inclusive range) that mark an invalid e-mail.
    invalid_email_status_range: tuple = (174, 178)
    # Business interaction specifications that are sales.
    sales_interaction_specs: tuple = (2, 5230, 5150)
    # Order attribute ids: referral code, broadband provider, number portability.
    referral_char: int = 420
    broadband_provider_char: int = 10016
    order_mnp_char: int = 526
    # Order item attribute ids and their output columns.
    item_provider_chars: tuple = (
        ("mnp_provider", 527),
        ("mobile_provider", 591),
        ("mnp_new_provider", 63),
    )
    # An address belongs to a product when addr_tp_id and data_tp_id are these.
    product_address_type: int = 1
    product_address_data_type: int = 20
    # Price charge types that give the activation price.
    activation_charge_types: tuple = (1, 2)
    # Product statuses that are not live.
    excluded_product_statuses: tuple = (10600, 10601, 10604, 10605)
    # Plan priority by product status, 1 being the best.
    plan_priority: tuple = ((10606, 1), (10603, 2), (10607, 3), (10602, 4))
    # Offers that are SIM-card orders.
    sim_offers: tuple = (1381, 9)
    # Account type of a billing account.
    billing_account_type: int = 224
    # Product category meaning broadband.
    broadband_category: str = "BROADBAND"
    # Delivery status given to order lines that have none.
    default_delivery_status: str = "Order Creation"
    # The two-character text that an order attribute uses for "no value".
    empty_value_marker: str = '""'
    # Translation languages: output suffix and language code.
    languages: tuple = (("en", "en"), ("fr", "fr"))


# Code sets of the shared code table (gnl_code.ent_code_name).
GNL_ST = "GNL_ST"
CUST_TP = "CUST_TP"
PARTY_TP = "PARTY_TP"
CUST_ACCT_SUB_TP = "CUST_ACCT_SUB_TP"
ORD_ITEM_ACTN_TP = "ORD_ITEM_ACTN_TP"
BSN_FLOW_SPEC = "BSN_FLOW_SPEC"
BSN_INTER_SPEC = "BSN_INTER_SPEC"
BSN_INTER_ST = "BSN_INTER_ST"
ORD_ITEM_ST = "ORD_ITEM_ST"
ORD_ST = "ORD_ST"
GNL_CHAR = "GNL_CHAR"
PRC_CHRG_TP = "PRC_CHRG_TP"

DEFAULT_CODES = WarehouseCodes()
